-- Comparable title keys of catalog titles and feed names.
SELECT 'movies' AS source, row_ord, lower(regexp_replace(title, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g')) AS title_key FROM movies
UNION ALL
SELECT 'feed' AS source, row_ord, lower(regexp_replace(movie_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g')) AS title_key FROM feed
