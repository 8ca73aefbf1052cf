SELECT row_number() OVER (ORDER BY listing_id) AS row_no, name, street, city, state, zip, website, phone, source
FROM ({{listings_clean}})
