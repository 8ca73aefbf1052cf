-- The distinct websites and phones that each of five sources claims for each shop.
WITH asking AS ({{listings_clean}}),
raw AS (
    SELECT 'listings' AS claimant, name, street, city, website, phone FROM listings
    UNION SELECT 'saved_listings', name, street, city, website, phone FROM saved_listings
    UNION SELECT 'open_data_listing', name, street, city, website, phone FROM ({{open_data_listing}})
    UNION SELECT 'card_contacts', name, street, city, website, phone FROM ({{card_contacts}})
    UNION SELECT 'search', name, street, city, url, NULL FROM ({{search_choices}}) WHERE is_best
),
listing AS (
    SELECT *, '' AS state, '' AS zip FROM ({{cleaned}}) WHERE (name || street || city) IS NOT NULL
),
addressed AS (SELECT match_key, claimant, website AS address FROM listing)
SELECT match_key AS item, claimant AS source, 'website' AS field, domain AS value
FROM ({{url_forms}})
WHERE contains(domain, '.')
    AND NOT EXISTS (FROM host_rules WHERE list_name = 'search_ban' AND contains(domain, fragment))
UNION
SELECT match_key, claimant, 'phone', phone FROM ({{standardized}}) WHERE phone_ok
