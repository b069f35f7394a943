-- Release dates after repairing missing or placeholder dates of unrated, matched movies.
WITH latest_search AS (
    SELECT * FROM search_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, response_id DESC) = 1
),
first_hit AS (
    SELECT query, results[1] AS hit FROM latest_search WHERE len(results) > 0
),
b AS (
    SELECT m.*, (m.vote_average = 0 AND NOT isnan(m.vote_average) AND f.query IS NOT NULL) AS target,
           f.hit AS hit
    FROM movies m LEFT JOIN first_hit f ON m.title = f.query
)
SELECT row_ord, id, CASE WHEN target AND hit.release_date IS NOT NULL AND hit.release_date <> ''
                 AND (release_date IS NULL OR release_date = '' OR release_date = 'nan' OR suffix(release_date, '-01-01'))
            THEN hit.release_date ELSE release_date END AS release_date
FROM b
