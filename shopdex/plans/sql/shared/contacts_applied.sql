-- The cleaned listings with their blanks filled from the table "contacts".
SELECT
    l.listing_id, l.name, l.street, l.city, l.state, l.zip,
    coalesce(l.website, c.website) AS website,
    coalesce(l.phone, c.phone) AS phone,
    l.source,
    l.website IS NULL AND c.website IS NOT NULL AS website_filled,
    l.phone IS NULL AND c.phone IS NOT NULL AS phone_filled
FROM ({{listings_clean}}) l LEFT JOIN contacts c USING (match_key)
