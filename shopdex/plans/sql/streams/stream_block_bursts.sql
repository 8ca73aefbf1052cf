WITH blocked AS (
    SELECT DISTINCT fetch_id, lower(trim(host, {{BLANKS}})) AS host, fetched_at, status
    FROM site_fetches
    WHERE status IN (403, 429)
),
paused AS (
    SELECT *, fetched_at > lag(fetched_at) OVER in_order + INTERVAL 24 HOURS AS is_new
    FROM blocked
    WINDOW in_order AS (PARTITION BY host ORDER BY fetched_at, fetch_id)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY host ORDER BY fetched_at, fetch_id) AS burst
    FROM paused
)
SELECT
    host,
    first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id,
    min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at,
    count(*) AS blocked,
    count(*) FILTER (status = 429) AS rate_limited
FROM numbered
GROUP BY host, burst
