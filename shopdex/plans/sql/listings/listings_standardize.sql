WITH listing AS ({{listings_clean}})
SELECT listing_id, state, zip, zip_ok, phone, phone_ok FROM ({{standardized}})
