-- Feed release dates: YYYY-01-01 from the year key, '' without one.
SELECT row_ord, coalesce(CAST(CASE WHEN TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE)) AND abs(TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE)) < 2147483648 AND TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE)) THEN CAST(TRY_CAST(regexp_replace(year, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g') AS DOUBLE) AS INTEGER) END AS VARCHAR) || '-01-01', '') AS release_date FROM feed
