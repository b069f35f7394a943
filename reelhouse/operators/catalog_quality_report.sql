-- One row of catalog data-quality counts.
WITH per_id AS (SELECT id, count(*) AS n FROM movies GROUP BY id)
SELECT (SELECT count(*) FROM movies) AS rows,
       (SELECT count(*) FROM per_id) AS distinct_ids,
       (SELECT coalesce(sum(n), 0) FROM per_id WHERE n > 1) AS repeated_id_rows,
       (SELECT count(*) FROM movies WHERE title IS NULL) AS null_titles,
       (SELECT count(*) FROM movies WHERE vote_average = 0 AND NOT isnan(vote_average)) AS unrated,
       (SELECT count(*) FROM movies WHERE vote_average IS NULL) AS null_ratings,
       (SELECT count(*) FROM movies WHERE popularity IS NULL OR isnan(popularity)) AS missing_popularity,
       (SELECT count(*) FROM movies WHERE release_date IS NULL OR release_date = '') AS missing_dates,
       (SELECT count(*) FROM movies WHERE suffix(release_date, '-01-01')) AS placeholder_dates,
       (SELECT count(*) FROM movies m WHERE NOT EXISTS (SELECT 1 FROM credits c WHERE c.movie_id = m.id)) AS without_credits,
       (SELECT count(*) FROM credits c WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.id = c.movie_id)) AS credits_orphans
