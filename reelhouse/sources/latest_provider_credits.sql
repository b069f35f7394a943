-- One credit record per requested id: cast and crew of its latest successful response.
SELECT request_id, response_id, body."cast" AS "cast", body.crew AS crew
FROM credit_responses WHERE status = 200
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
