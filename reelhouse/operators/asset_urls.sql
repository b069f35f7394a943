-- Poster and backdrop URLs of each latest detail record, with the fallback poster.
WITH latest_detail AS (
    SELECT request_id, body.poster_path AS poster_path, body.backdrop_path AS backdrop_path
    FROM detail_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT request_id, coalesce(CASE WHEN regexp_replace(poster_path, '^/', '') <> '' THEN 'https://images.example.org/w500/' || regexp_replace(poster_path, '^/', '') END, 'https://images.example.org/no-poster.png') AS poster_url, CASE WHEN regexp_replace(backdrop_path, '^/', '') <> '' THEN 'https://images.example.org/original/' || regexp_replace(backdrop_path, '^/', '') END AS backdrop_url
FROM latest_detail
