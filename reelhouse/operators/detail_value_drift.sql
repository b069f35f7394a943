-- Change of popularity and votes between the first and latest successful detail responses.
WITH ok AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) AS first_pos,
              row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) AS last_pos,
              count(*) OVER (PARTITION BY request_id) AS ok_responses
    FROM detail_responses WHERE status = 200
)
SELECT f.request_id, f.ok_responses, timezone('UTC', f.fetched_at) AS first_fetched_at,
       timezone('UTC', l.fetched_at) AS last_fetched_at,
       l.body.popularity - f.body.popularity AS popularity_change,
       l.body.vote_count - f.body.vote_count AS vote_count_change
FROM ok f JOIN ok l ON f.request_id = l.request_id AND f.first_pos = 1 AND l.last_pos = 1
WHERE f.ok_responses >= 2
