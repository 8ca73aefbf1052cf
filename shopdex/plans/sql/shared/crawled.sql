-- The crawl of each distinct "site" of the table "sites".
WITH good AS MATERIALIZED ({{good_pages}}),
homes AS (
    SELECT s.site, s.origin, coalesce(own.page_key, base.page_key) AS home_key
    FROM (WITH addressed AS (SELECT DISTINCT site, site AS address FROM sites) FROM ({{url_forms}})) s
    LEFT JOIN good own ON own.page_key = rtrim(s.site, '/')
    LEFT JOIN good base ON base.page_key = rtrim(s.origin, '/')
),
tries AS (
    SELECT site, 0 AS path_no, 'home' AS found_at, home_key AS page_key FROM homes
    UNION ALL
    SELECT site, path_no, contact_path, origin || contact_path
    FROM homes, ({{contact_paths}})
    WHERE home_key IS NOT NULL
),
found AS (
    SELECT site, found_at, first_phone, fetch_id
    FROM tries JOIN good USING (page_key)
    WHERE first_phone IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY path_no) = 1
),
addressed AS (
    SELECT site, final_url AS address FROM homes LEFT JOIN good ON page_key = home_key
)
SELECT
    site,
    address IS NOT NULL AS reached,
    coalesce(canonical, site) AS final_site,
    first_phone AS phone,
    found_at,
    fetch_id
FROM ({{url_forms}}) LEFT JOIN found USING (site)
