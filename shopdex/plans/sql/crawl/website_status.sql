WITH good AS MATERIALIZED (
    WITH addressed AS (SELECT page_key, final_url, html, final_url AS address FROM ({{good_pages}}))
    SELECT page_key, final_url, html, domain AS final_domain FROM ({{url_forms}})
),
worded AS MATERIALIZED (
    WITH addressed AS (SELECT *, page_key AS address FROM good)
    SELECT page_key, final_url, final_domain, lower(html).replace(domain, 'domain').replace(final_domain, 'domain') AS body
    FROM ({{url_forms}})
),
parking AS (
    SELECT body FROM worded GROUP BY body
    HAVING contains(body, 'for sale') AND count(DISTINCT final_domain) >= 5
        OR regexp_matches(body, 'domain( name)?( |<[^<>]*>)+((is|may be) )?(for sale|parked)|buy this domain')
),
fetched AS (SELECT rtrim(url, '/') FROM site_fetches)
SELECT
    listing_id,
    website,
    CASE
        WHEN rtrim(canonical, '/') NOT IN (FROM fetched) AND rtrim(origin, '/') NOT IN (FROM fetched) THEN 'unfetched'
        WHEN page.page_key IS NULL THEN 'down'
        WHEN page.body IN (FROM parking) THEN 'parked'
        WHEN page.final_domain != domain THEN 'moved'
        ELSE 'live'
    END AS status,
    page.final_url
FROM ({{listings_clean}})
JOIN ({{canonical_urls}}) USING (listing_id)
LEFT JOIN good given ON given.page_key = rtrim(canonical, '/')
LEFT JOIN worded page ON page.page_key = coalesce(given.page_key, rtrim(origin, '/'))
