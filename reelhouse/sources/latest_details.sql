-- One detail record per requested id: the body of its latest successful response.
WITH latest AS (
    SELECT * FROM detail_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT request_id, response_id, timezone('UTC', fetched_at) AS fetched_at, body.id AS id, body.title AS title,
       body.original_title AS original_title, body.original_language AS original_language,
       body.overview AS overview, body.tagline AS tagline, body.homepage AS homepage, body.status AS status,
       body.release_date AS release_date, body.budget AS budget, body.revenue AS revenue, body.runtime AS runtime,
       body.popularity AS popularity, body.vote_average AS vote_average, body.vote_count AS vote_count,
       body.genres AS genres, body.production_companies AS production_companies,
       body.production_countries AS production_countries, body.spoken_languages AS spoken_languages,
       body.poster_path AS poster_path, body.backdrop_path AS backdrop_path
FROM latest
