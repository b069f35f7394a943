-- Whether any title matches each probe pattern (ignoring case), with the first match's values.
WITH patterns AS (
    SELECT * FROM (VALUES ('lantern'), ('^the '), ('bridge.*river'), ('[0-9]$'), ('no such title at all')) t(pattern)
),
hits AS (
    SELECT p.pattern, m.row_ord, m.vote_average,
           CASE WHEN isnan(m.popularity) THEN NULL ELSE m.popularity END AS popularity
    FROM patterns p JOIN movies m ON regexp_matches(m.title, '(?i)' || p.pattern)
)
SELECT p.pattern, count(h.row_ord) > 0 AS found,
       arg_min(h.vote_average, h.row_ord) AS vote_average, arg_min(h.popularity, h.row_ord) AS popularity
FROM patterns p LEFT JOIN hits h USING (pattern)
GROUP BY p.pattern
