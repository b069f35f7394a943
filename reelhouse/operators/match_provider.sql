-- Each unrated movie with the first hit of the latest successful search for its exact title.
WITH latest_search AS (
    SELECT * FROM search_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, response_id DESC) = 1
),
first_hit AS (
    SELECT query, results[1] AS hit FROM latest_search WHERE len(results) > 0
)
SELECT m.row_ord, m.id, m.title, f.query IS NOT NULL AS matched, f.hit.id AS hit_id,
       f.hit.vote_average AS hit_vote_average, f.hit.vote_count AS hit_vote_count,
       f.hit.popularity AS hit_popularity, f.hit.release_date AS hit_release_date
FROM movies m LEFT JOIN first_hit f ON m.title = f.query
WHERE m.vote_average = 0 AND NOT isnan(m.vote_average)
