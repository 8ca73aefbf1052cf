SELECT
    fetch_id,
    rtrim(url, '/') AS page_key,
    lag(fetched_at) OVER in_order AS previous_at,
    fetched_at AS changed_at,
    lag(first_phone) OVER in_order AS old_phone,
    first_phone AS new_phone
FROM ({{parsed_fetches}})
WHERE status < 400 AND first_phone IS NOT NULL
WINDOW in_order AS (PARTITION BY rtrim(url, '/') ORDER BY fetched_at, fetch_id)
QUALIFY old_phone != new_phone
