-- Every prepared item's title, repeats kept.
SELECT m.row_ord, c.row_ord AS credits_row_ord, m.id, m.title
FROM movies m JOIN credits c ON m.id = c.movie_id
