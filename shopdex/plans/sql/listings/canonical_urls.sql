WITH addressed AS (
    SELECT listing_id, website AS address FROM ({{listings_clean}}) WHERE website IS NOT NULL
)
SELECT listing_id, canonical, canonical_slash, origin, host, domain FROM ({{url_forms}})
