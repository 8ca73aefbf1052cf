WITH members AS MATERIALIZED (
    FROM ({{listings_clean}}) WHERE name IS NOT NULL AND coalesce(street, city) IS NOT NULL
),
links AS (
    SELECT listing_id AS a, min(listing_id) OVER (PARTITION BY match_key) AS b FROM members
    UNION ALL
    SELECT left_id, right_id FROM ({{near_duplicate_listings}})
)
SELECT
    listing_id,
    lowest AS shop_id,
    count(*) OVER shop AS cluster_size,
    arg_min(website, listing_id) FILTER (website IS NOT NULL) OVER shop AS website,
    arg_min(phone, listing_id) FILTER (phone IS NOT NULL) OVER shop AS phone
FROM members JOIN ({{components}}) USING (listing_id)
WINDOW shop AS (PARTITION BY lowest)
