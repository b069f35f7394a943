-- The latest successful detail response per requested id, as a stream of the log must end.
SELECT request_id, response_id, timezone('UTC', fetched_at) AS fetched_at, body.title AS title, body.popularity AS popularity,
       body.vote_count AS vote_count
FROM detail_responses WHERE status = 200
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
