-- The three most popular prepared items with one hero image (backdrop, else poster).
WITH latest_detail AS (
    SELECT request_id, body.poster_path AS poster_path, body.backdrop_path AS backdrop_path
    FROM detail_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
latest_search AS (
    SELECT * FROM search_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, response_id DESC) = 1
),
first_hit AS (SELECT query, results[1] AS hit FROM latest_search WHERE len(results) > 0),
routed AS (
    SELECT row_ord, id, title,
           CASE WHEN id > 459488 AND title IS NOT NULL AND title <> '' THEN 'search' ELSE 'id' END AS route
    FROM movies
),
paths AS (
    SELECT r.row_ord, r.id, r.route,
           CASE WHEN r.route = 'id' THEN d.poster_path ELSE f.hit.poster_path END AS poster_path,
           CASE WHEN r.route = 'id' THEN d.backdrop_path ELSE f.hit.backdrop_path END AS backdrop_path
    FROM routed r
    LEFT JOIN latest_detail d ON r.route = 'id' AND d.request_id = r.id
    LEFT JOIN first_hit f ON r.route = 'search' AND f.query = r.title
),
resolved AS (
    SELECT row_ord, id, route, coalesce(CASE WHEN regexp_replace(poster_path, '^/', '') <> '' THEN 'https://images.example.org/w500/' || regexp_replace(poster_path, '^/', '') END, 'https://images.example.org/no-poster.png') AS poster_url,
           CASE WHEN regexp_replace(backdrop_path, '^/', '') <> '' THEN 'https://images.example.org/original/' || regexp_replace(backdrop_path, '^/', '') END AS backdrop_url
    FROM paths
),
items AS (
    SELECT m.row_ord, c.row_ord AS credits_row_ord, m.id, m.title, coalesce(m.overview, '') AS overview,
           CASE WHEN isnan(m.popularity) THEN NULL ELSE m.popularity END AS popularity
    FROM movies m JOIN credits c ON m.id = c.movie_id
),
top AS (
    SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, row_ord, credits_row_ord) AS INTEGER) AS rank,
           row_ord, id, title, overview
    FROM items ORDER BY rank LIMIT 3
)
SELECT t.rank, t.row_ord, t.id, t.title, t.overview, coalesce(r.backdrop_url, r.poster_url) AS image
FROM top t LEFT JOIN resolved r ON r.row_ord = t.row_ord
