-- Movies rows rated exactly 0; null and NaN ratings are not selected.
SELECT row_ord, id, title, release_date
FROM movies
WHERE vote_average = 0 AND NOT isnan(vote_average)
