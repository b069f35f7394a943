-- Ids held by two or more movies rows: copies, distinct versions, titles and first row.
WITH versions AS (
    SELECT id, count(*) AS versions FROM (
        SELECT DISTINCT id, title, original_title, original_language, overview, tagline, homepage, status,
               release_date, budget, revenue, runtime, popularity, vote_average, vote_count, genres, keywords,
               production_companies, production_countries, spoken_languages
        FROM movies) GROUP BY id
)
SELECT m.id, count(*) AS copies, any_value(v.versions) AS versions,
       list_sort(list(DISTINCT m.title) FILTER (WHERE m.title IS NOT NULL)) AS titles,
       min(m.row_ord) AS first_row_ord
FROM movies m JOIN versions v ON v.id = m.id
GROUP BY m.id
HAVING count(*) >= 2
