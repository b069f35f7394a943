-- Twenty highest-rated prepared items with popularity strictly above 20
-- (NaN and null excluded), ties in catalog order.
WITH items AS (
    SELECT m.row_ord, c.row_ord AS credits_row_ord, m.id, m.title,
           CASE WHEN isnan(m.popularity) THEN NULL ELSE m.popularity END AS popularity,
           CASE WHEN isnan(m.vote_average) THEN NULL ELSE m.vote_average END AS rating,
           m.vote_average
    FROM movies m JOIN credits c ON m.id = c.movie_id
)
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, row_ord, credits_row_ord) AS INTEGER) AS rank,
       row_ord, credits_row_ord, id, title, popularity, vote_average
FROM items
WHERE popularity > 20
ORDER BY rank
LIMIT 20
