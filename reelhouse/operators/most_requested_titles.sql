-- The 20 most requested provider ids with their latest successful title.
WITH per_id AS (
    SELECT request_id, count(*) AS responses, count(*) FILTER (WHERE status = 200) AS ok FROM detail_responses GROUP BY 1
),
latest AS (
    SELECT request_id, body.title AS title FROM detail_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY p.responses DESC, p.request_id) AS INTEGER) AS rank,
       p.request_id, p.responses, p.ok, l.title
FROM per_id p LEFT JOIN latest l USING (request_id)
ORDER BY rank
LIMIT 20
