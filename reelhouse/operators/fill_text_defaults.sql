-- Null overview and release date become empty text.
SELECT row_ord, id, coalesce(overview, '') AS overview, coalesce(release_date, '') AS release_date
FROM movies
