WITH feeds AS (
    FROM ({{open_data_listing}}) JOIN feed_pulls USING (pull_id)
    QUALIFY rank() OVER (PARTITION BY feed ORDER BY pulled_at DESC, pull_id DESC) = 1
),
raw AS (
    SELECT [1, curated_id] AS trust, name, street, city, state, zip, website, NULL AS phone
    FROM curated_listings
    UNION ALL
    SELECT [2, pull_id, record_no], name, street, city, state, zip, website, phone FROM feeds
    UNION ALL
    SELECT [3, listing_id], name, street, city, state, zip, website, phone FROM listings
),
listing AS (
    SELECT
        match_key,
        any_value(COLUMNS('^(name|street|city|state|zip|website|phone)$') ORDER BY trust) AS '\1',
        bool_or(trust[1] = 1) AS in_curated,
        bool_or(trust[1] = 2) AS in_feed,
        bool_or(trust[1] = 3) AS in_listings
    FROM ({{cleaned}})
    WHERE name IS NOT NULL AND coalesce(street, city) IS NOT NULL
    GROUP BY match_key
)
SELECT * EXCLUDE (zip_ok, phone_ok) FROM ({{standardized}})
