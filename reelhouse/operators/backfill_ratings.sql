-- Ratings, votes and popularity after backfilling unrated, matched movies (absent values write 0).
WITH latest_search AS (
    SELECT * FROM search_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, response_id DESC) = 1
),
first_hit AS (
    SELECT query, results[1] AS hit FROM latest_search WHERE len(results) > 0
),
b AS (
    SELECT m.*, (m.vote_average = 0 AND NOT isnan(m.vote_average) AND f.query IS NOT NULL) AS target,
           f.hit AS hit
    FROM movies m LEFT JOIN first_hit f ON m.title = f.query
)
SELECT row_ord, id,
       CASE WHEN target THEN coalesce(hit.vote_average, 0.0) ELSE vote_average END AS vote_average,
       CASE WHEN target THEN coalesce(hit.vote_count, 0) ELSE vote_count END AS vote_count,
       CASE WHEN target THEN coalesce(hit.popularity, 0.0) ELSE popularity END AS popularity
FROM b
