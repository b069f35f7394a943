-- Consecutive ids after the largest catalog id, in feed order, for the new feed rows.
WITH keyed AS (
    SELECT row_ord, movie_name, lower(regexp_replace(movie_name, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g')) AS title_key, CASE WHEN TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE)) < 2147483648 AND TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE)) THEN CAST(TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE) AS INTEGER) END AS year FROM feed
),
catalog_keys AS (
    SELECT DISTINCT lower(regexp_replace(title, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g')) AS title_key, CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(year(try_strptime(release_date, '%Y-%m-%d')) AS INTEGER) END AS year FROM movies
),
new_rows AS (
    SELECT * FROM keyed k
    WHERE NOT EXISTS (SELECT 1 FROM catalog_keys c WHERE c.title_key = k.title_key AND c.year = k.year)
)
SELECT row_ord, (SELECT coalesce(max(id), 0) FROM movies) + row_number() OVER (ORDER BY row_ord) AS id
FROM new_rows
