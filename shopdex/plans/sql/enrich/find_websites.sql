WITH resumed AS MATERIALIZED (
    SELECT l.* REPLACE (r.website AS website), matched
    FROM ({{listings_clean}}) l JOIN ({{resume_websites}}) r USING (listing_id)
),
asking AS (SELECT listing_id, name, city FROM resumed WHERE website IS NULL AND name IS NOT NULL),
picks AS (SELECT listing_id, url, query FROM ({{search_choices}}) WHERE is_best)
SELECT
    listing_id, name, street, city, state, zip,
    coalesce(resumed.website, url) AS website,
    phone, source,
    if(resumed.website IS NULL, query, if(matched, 'saved', 'listing')) AS found_by
FROM resumed LEFT JOIN picks USING (listing_id)
