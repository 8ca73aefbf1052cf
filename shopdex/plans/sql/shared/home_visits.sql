-- Where each reachable "website" of the table "websites" ends up, and the phone it shows.
WITH good AS MATERIALIZED ({{good_pages}}),
listed AS (
    WITH addressed AS (SELECT DISTINCT website, website AS address FROM websites)
    FROM ({{url_forms}})
),
addressed AS (
    SELECT l.website, home.final_url AS address, home.first_phone AS home_phone
    FROM listed l
    LEFT JOIN good base ON base.page_key = rtrim(l.origin, '/')
    JOIN good home ON home.page_key = coalesce(base.page_key, rtrim(l.canonical, '/'))
),
tries AS (
    FROM ({{url_forms}}), ({{contact_paths}}) WHERE contact_path NOT IN ('/store', '/stores')
)
SELECT
    website,
    address AS final_site,
    coalesce(home_phone, arg_min(first_phone, path_no) FILTER (first_phone IS NOT NULL)) AS phone
FROM tries LEFT JOIN good ON page_key = origin || contact_path
GROUP BY website, address, home_phone
