SELECT
    rtrim(url, '/') AS page_key,
    last(f.fetch_id ORDER BY f.fetched_at, f.fetch_id) AS fetch_id,
    max(f.fetched_at) AS fetched_at,
    last(f.status ORDER BY f.fetched_at, f.fetch_id) AS status,
    last(f.fetch_id ORDER BY f.fetched_at, f.fetch_id) FILTER (f.status < 400) AS last_ok_fetch_id,
    max(f.fetched_at) FILTER (f.status < 400) AS last_ok_at,
    min(f.fetched_at) AS first_fetched_at
FROM site_fetches f
GROUP BY page_key
