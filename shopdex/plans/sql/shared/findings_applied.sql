-- The cleaned listings with the "final_site" and "phone" that the table "findings" has for them.
SELECT
    l.listing_id, l.name, l.street, l.city, l.state, l.zip,
    coalesce(f.final_site, l.website) AS website,
    coalesce(l.phone, f.phone) AS phone,
    l.source,
    coalesce(f.final_site != l.website, false) AS website_changed,
    l.phone IS NULL AND f.phone IS NOT NULL AS phone_filled
FROM ({{listings_clean}}) l LEFT JOIN findings f ON f.website = l.website
