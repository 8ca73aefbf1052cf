WITH addressed AS (SELECT site, reached, site AS address FROM ({{site_crawl}}) WHERE phone IS NULL),
waiting AS MATERIALIZED ({{url_forms}}),
options AS (
    SELECT site, host, 1 AS turn, rtrim(site, '/') AS page_key FROM waiting WHERE NOT reached
    UNION ALL SELECT site, host, 2, rtrim(origin, '/') FROM waiting WHERE NOT reached
    UNION ALL SELECT site, host, path_no, origin || contact_path FROM waiting, ({{contact_paths}}) WHERE reached
),
wanted AS (
    SELECT site, host, arg_min(page_key, turn) AS page_key
    FROM options ANTI JOIN ({{latest_responses}}) USING (page_key)
    GROUP BY ALL
)
SELECT
    page_key,
    host,
    count(*) AS sites,
    row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, page_key) AS host_slot
FROM wanted
GROUP BY page_key, host
