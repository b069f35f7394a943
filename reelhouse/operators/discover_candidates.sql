-- The 200 most popular listed films of 2024 and 2025 with at least 20 votes.
WITH latest_listing AS (
    SELECT * FROM listing_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY release_year, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
entries AS (
    SELECT release_year, page, unnest(results) AS film, generate_subscripts(results, 1) - 1 AS pos
    FROM latest_listing
),
ranked AS (
    SELECT release_year, page, CAST(pos AS INTEGER) AS pos, film.id AS id, film.title AS title,
           film.popularity AS popularity, film.vote_count AS vote_count,
           row_number() OVER (PARTITION BY release_year ORDER BY
               CASE WHEN isnan(film.popularity) THEN NULL ELSE film.popularity END DESC NULLS LAST, page, pos) AS rank
    FROM entries
    WHERE release_year IN (2024, 2025) AND film.vote_count >= 20
),
candidates AS (SELECT * FROM ranked WHERE rank <= 200)
SELECT release_year, CAST(rank AS INTEGER) AS rank, id, title, popularity, vote_count, page, pos FROM candidates
