SELECT * EXCLUDE (match_key), count(*) OVER shop AS copies, max(listing_id) OVER shop AS last_listing_id
FROM ({{listings_clean}})
WHERE name IS NOT NULL AND coalesce(street, city) IS NOT NULL
WINDOW shop AS (PARTITION BY match_key)
QUALIFY listing_id = min(listing_id) OVER shop
