-- Years of catalog dates (valid yyyy-MM-dd only) and of feed year text (whole numbers only).
SELECT 'movies' AS source, row_ord, CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(year(try_strptime(release_date, '%Y-%m-%d')) AS INTEGER) END AS year FROM movies
UNION ALL
SELECT 'feed' AS source, row_ord, CASE WHEN TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE)) < 2147483648 AND TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE)) THEN CAST(TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE) AS INTEGER) END AS year FROM feed
