-- Accepted discovered films per target year and the running total.
WITH RECURSIVE latest_listing AS (
    SELECT * FROM listing_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY release_year, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
entries AS (
    SELECT release_year, page, unnest(results) AS film, generate_subscripts(results, 1) - 1 AS pos
    FROM latest_listing
),
ranked AS (
    SELECT release_year, page, CAST(pos AS INTEGER) AS pos, film.id AS id, film.title AS title,
           film.popularity AS popularity, film.vote_count AS vote_count,
           row_number() OVER (PARTITION BY release_year ORDER BY
               CASE WHEN isnan(film.popularity) THEN NULL ELSE film.popularity END DESC NULLS LAST, page, pos) AS rank
    FROM entries
    WHERE release_year IN (2024, 2025) AND film.vote_count >= 20
),
candidates AS (SELECT * FROM ranked WHERE rank <= 200),
unseen AS (
    SELECT c.* FROM candidates c
    WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE lower(regexp_replace(m.title, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g')) = lower(regexp_replace(c.title, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g')))
      AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.id = c.id)
),
latest_detail AS (
    SELECT request_id, body.title AS details_title FROM detail_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
latest_credit AS (
    SELECT DISTINCT request_id FROM credit_responses WHERE status = 200
),
attached AS (
    SELECT u.release_year, CAST(u.rank AS INTEGER) AS rank, u.id, u.title, d.details_title
    FROM unseen u JOIN latest_detail d ON d.request_id = u.id
    WHERE u.id IN (SELECT request_id FROM latest_credit)
),
arrivals AS (
    SELECT *, lower(regexp_replace(title, '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\pZ]+$', '', 'g')) AS key, row_number() OVER (ORDER BY release_year, rank) AS n FROM attached
),
walk AS (
    SELECT 0 AS n, CAST([] AS BIGINT[]) AS ids, CAST([] AS VARCHAR[]) AS keys, false AS accepted
    UNION ALL
    SELECT a.n,
           CASE WHEN ok THEN (CASE WHEN a.id IS NULL THEN w.ids ELSE list_append(w.ids, a.id) END) ELSE w.ids END,
           CASE WHEN ok THEN (CASE WHEN a.key IS NULL THEN w.keys ELSE list_append(w.keys, a.key) END) ELSE w.keys END,
           ok
    FROM walk w
    JOIN arrivals a ON a.n = w.n + 1,
    LATERAL (SELECT NOT (coalesce(list_contains(w.ids, a.id), false) OR coalesce(list_contains(w.keys, a.key), false)) AS ok)
),
accepted AS (
    SELECT row_number() OVER (ORDER BY a.n) AS seq, a.release_year, a.rank, a.id, a.title
    FROM walk w JOIN arrivals a ON a.n = w.n
    WHERE w.accepted
),
years AS (SELECT * FROM (VALUES (2024), (2025)) t(release_year)),
per_year AS (
    SELECT y.release_year, (SELECT count(*) FROM accepted a WHERE a.release_year = y.release_year) AS added FROM years y
)
SELECT CAST(release_year AS INTEGER) AS release_year, added,
       CAST(sum(added) OVER (ORDER BY release_year) AS BIGINT) AS running_total
FROM per_year
