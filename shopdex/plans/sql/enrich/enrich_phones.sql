WITH findings AS (
    SELECT website, final_site, phone FROM ({{directory_hops}})
    UNION
    SELECT website, final_site, c.phone
    FROM ({{listings_clean}})
    JOIN ({{canonical_urls}}) USING (listing_id)
    JOIN ({{site_crawl}}) c ON site = canonical
)
FROM ({{findings_applied}})
