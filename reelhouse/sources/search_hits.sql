-- One row per hit of each query's latest successful search (pos 0-based).
WITH latest AS (
    SELECT * FROM search_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, response_id DESC) = 1
),
hits AS (
    SELECT query, response_id, unnest(results) AS hit, generate_subscripts(results, 1) - 1 AS pos FROM latest
)
SELECT query, CAST(pos AS INTEGER) AS pos, response_id, hit.id AS id, hit.title AS title,
       hit.vote_average AS vote_average, hit.vote_count AS vote_count, hit.popularity AS popularity,
       hit.release_date AS release_date, hit.poster_path AS poster_path, hit.backdrop_path AS backdrop_path
FROM hits
