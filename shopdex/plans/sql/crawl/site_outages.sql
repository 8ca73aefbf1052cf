WITH attempts AS (
    SELECT DISTINCT rtrim(url, '/') AS page_key, fetched_at, fetch_id, status, coalesce(status < 400, false) AS ok
    FROM site_fetches
),
placed AS (
    SELECT
        *,
        row_number() OVER in_order AS attempt,
        count(*) FILTER (ok) OVER in_order AS successes,
        lead(fetched_at) OVER in_order AS next_at
    FROM attempts
    WINDOW in_order AS (PARTITION BY page_key ORDER BY fetched_at, fetch_id)
)
SELECT
    page_key,
    first(fetch_id ORDER BY attempt) AS first_fetch_id,
    min(fetched_at) AS started_at,
    count(*) AS failures,
    last(status ORDER BY attempt) AS last_status,
    last(next_at ORDER BY attempt) AS recovered_at,
    min(attempt) > 1 AS was_up
FROM placed
WHERE NOT ok
GROUP BY page_key, successes
