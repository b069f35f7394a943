-- The first prepared item, in catalog order, whose title equals the catalog's first title.
WITH items AS (
    SELECT m.row_ord, c.row_ord AS credits_row_ord, m.id, m.title
    FROM movies m JOIN credits c ON m.id = c.movie_id
),
seed AS (
    SELECT title FROM items WHERE title IS NOT NULL ORDER BY row_ord, credits_row_ord LIMIT 1
)
SELECT row_ord, credits_row_ord, id, title
FROM items
WHERE title = (SELECT title FROM seed)
ORDER BY row_ord, credits_row_ord
LIMIT 1
