-- Responses per log and UTC day, by outcome, and distinct requests fetched.
WITH logs AS (
    SELECT 'search' AS kind, fetched_at, status, query AS request_key FROM search_responses
    UNION ALL SELECT 'listing', fetched_at, status, CAST(release_year AS VARCHAR) || '/' || CAST(page AS VARCHAR) FROM listing_responses
    UNION ALL SELECT 'details', fetched_at, status, CAST(request_id AS VARCHAR) FROM detail_responses
    UNION ALL SELECT 'credits', fetched_at, status, CAST(request_id AS VARCHAR) FROM credit_responses
)
SELECT kind, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER) AS DATE) AS day,
       count(*) AS responses,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status = 429) AS rate_limited,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_error,
       count(*) FILTER (WHERE NOT (status IN (200, 429, 404) OR status BETWEEN 500 AND 599)) AS other,
       count(DISTINCT request_key) AS requests
FROM logs
GROUP BY 1, 2
