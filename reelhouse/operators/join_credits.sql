-- Inner equi-join of movies and credits on id; repeated ids fan out.
SELECT m.row_ord, c.row_ord AS credits_row_ord, m.id, m.title, c.title AS credits_title
FROM movies m JOIN credits c ON m.id = c.movie_id
