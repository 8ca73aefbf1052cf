WITH outputs AS (
    SELECT 'fill_from_cards' AS job, listing_id, website, phone FROM ({{fill_from_cards}})
    UNION ALL SELECT 'fill_from_panels', listing_id, website, phone FROM ({{fill_from_panels}})
    UNION ALL SELECT 'find_websites', listing_id, website, phone FROM ({{find_websites}})
    UNION ALL SELECT 'enrich_from_sites', listing_id, website, phone FROM ({{enrich_from_sites}})
    UNION ALL SELECT 'enrich_phones', listing_id, website, phone FROM ({{enrich_phones}})
),
compared AS (
    SELECT
        o.*,
        o.website IS DISTINCT FROM l.website AS moved,
        l.phone IS NULL AND o.phone IS NOT NULL AS filled
    FROM outputs o JOIN ({{listings_clean}}) l USING (listing_id)
),
jobs AS (
    SELECT unnest(['fill_from_cards', 'fill_from_panels', 'find_websites', 'enrich_from_sites', 'enrich_phones']) AS job
)
SELECT
    job,
    count(listing_id) AS row_count,
    count(*) FILTER (moved) AS websites_changed,
    count(*) FILTER (filled) AS phones_filled,
    count(*) FILTER (moved OR filled) AS rows_changed,
    count(listing_id) - count(website) AS websites_missing,
    count(listing_id) - count(phone) AS phones_missing
FROM jobs LEFT JOIN compared USING (job)
GROUP BY job
