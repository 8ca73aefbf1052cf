-- The distinct links from the domain of a good page to another domain that is not banned.
WITH links AS (
    SELECT final_url, href
    FROM ({{latest_responses}}) JOIN ({{page_links}}) USING (fetch_id)
    WHERE ok AND is_http
),
addressed AS (SELECT final_url AS address FROM links UNION SELECT href FROM links),
forms AS ({{url_forms}})
SELECT DISTINCT page.domain AS source, linked.domain AS target
FROM links
JOIN forms page ON page.address = final_url
JOIN forms linked ON linked.address = href
WHERE page.domain NOT IN ('', linked.domain) AND linked.domain != '' AND NOT EXISTS (
    FROM host_rules WHERE list_name = 'crawl_ban' AND contains(linked.host, fragment)
)
