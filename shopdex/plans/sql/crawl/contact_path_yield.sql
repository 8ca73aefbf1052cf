WITH addressed AS (
    SELECT site AS address, coalesce(path_no, 99) AS won_at
    FROM ({{site_crawl}}) LEFT JOIN ({{contact_paths}}) ON contact_path = found_at
    WHERE reached AND found_at IS DISTINCT FROM 'home'
)
SELECT
    path_no,
    contact_path,
    count(address) AS tried,
    count(page_key) AS answered,
    count(*) FILTER (won_at = path_no) AS wins,
    wins / nullif(tried, 0) AS win_rate
FROM ({{contact_paths}})
LEFT JOIN ({{url_forms}}) ON won_at >= path_no
LEFT JOIN ({{latest_responses}}) ON ok AND page_key = origin || contact_path
GROUP BY path_no, contact_path
