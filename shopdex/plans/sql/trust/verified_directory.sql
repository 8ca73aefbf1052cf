WITH shops AS ({{listings_clean}}),
asking AS (FROM shops WHERE name IS NOT NULL),
candidates AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY listing_id, turn) AS candidate_id
    FROM (
        SELECT listing_id, name, 0 AS turn, 'listed' AS found_by, website FROM asking
        UNION ALL SELECT listing_id, name, candidate_no, 'search', url FROM ({{search_choices}})
        UNION ALL
        SELECT listing_id, name, turn, 'guess', 'https://' || slug || '.example.' || ending
        FROM (SELECT *, regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS slug FROM asking),
            (VALUES (101, 'com'), (102, 'org'), (103, 'net')) endings(turn, ending)
        WHERE length(slug) >= 4
    )
),
judged AS (
    WITH listings AS (
        SELECT shops.* REPLACE (candidate_id AS listing_id, candidates.website AS website)
        FROM candidates JOIN shops USING (listing_id)
    )
    SELECT listing_id AS candidate_id, canonical AS site, origin AS home, crawled.phone AS shown
    FROM (SELECT listing_id FROM ({{website_status}}) WHERE status IN ('live', 'moved'))
    JOIN ({{canonical_urls}}) USING (listing_id)
    LEFT JOIN ({{site_crawl}}) crawled ON crawled.site = canonical
),
addressed AS (
    SELECT candidate_id, shown, fetch_id, final_url AS address
    FROM (
        SELECT *, 1 AS choice, rtrim(site, '/') AS page_key FROM judged
        UNION ALL SELECT *, 2, rtrim(home, '/') FROM judged
    )
    JOIN ({{latest_responses}}) USING (page_key)
    WHERE ok
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY choice) = 1
),
verified AS (
    SELECT listing_id, found_by, fetch_id, shown, canonical AS final_site
    FROM ({{url_forms}}) JOIN candidates USING (candidate_id) JOIN ({{page_text}}) USING (fetch_id)
    WHERE contains(lower(visible_text), lower(name))
        AND NOT EXISTS (FROM host_rules WHERE list_name = 'search_ban' AND contains(host, fragment))
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY turn) = 1
)
SELECT
    listing_id, name, street, city, state, zip, final_site AS website,
    coalesce(phone, shown) AS phone, source, shops.website AS old_website, found_by, fetch_id
FROM shops LEFT JOIN verified USING (listing_id)
