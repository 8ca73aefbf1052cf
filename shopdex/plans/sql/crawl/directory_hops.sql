WITH listed AS MATERIALIZED (
    SELECT DISTINCT website, fetch_id, links, first_phone
    FROM ({{listings_clean}})
    JOIN ({{canonical_urls}}) USING (listing_id)
    LEFT JOIN ({{good_pages}}) ON page_key = rtrim(website, '/')
    WHERE EXISTS (FROM host_rules WHERE list_name = 'directory' AND contains(host, fragment))
),
sites AS MATERIALIZED (
    WITH addressed AS (
        SELECT website, unnest(links) AS address, generate_subscripts(links, 1) AS link_no
        FROM listed
        WHERE first_phone IS NULL
    )
    SELECT website, arg_min(canonical, link_no) AS site
    FROM ({{url_forms}})
    WHERE regexp_matches(address, '^https?://') AND NOT EXISTS (
        FROM host_rules WHERE list_name IN ('directory', 'crawl_ban') AND contains(host, fragment)
    )
    GROUP BY website
)
SELECT
    website,
    CASE
        WHEN listed.fetch_id IS NULL THEN 'unreachable'
        WHEN first_phone IS NOT NULL THEN 'directory_phone'
        WHEN site IS NULL THEN 'no_brand'
        ELSE 'hopped'
    END AS outcome,
    site AS brand_site,
    coalesce(final_site, website) AS final_site,
    coalesce(first_phone, phone) AS phone
FROM listed LEFT JOIN sites USING (website) LEFT JOIN ({{crawled}}) USING (site)
