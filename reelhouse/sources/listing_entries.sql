-- One row per film of each listing page's latest successful response.
WITH latest AS (
    SELECT * FROM listing_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY release_year, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
films AS (
    SELECT release_year, page, response_id, unnest(results) AS film, generate_subscripts(results, 1) - 1 AS pos
    FROM latest
)
SELECT release_year, page, CAST(pos AS INTEGER) AS pos, response_id, film.id AS id, film.title AS title,
       film.release_date AS release_date, film.popularity AS popularity, film.vote_count AS vote_count
FROM films
