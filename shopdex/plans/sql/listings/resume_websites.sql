WITH newest AS (
    FROM ({{clean_saved}})
    QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY saved_at DESC, row_id DESC) = 1
)
SELECT
    l.listing_id,
    s.row_id IS NOT NULL AS matched,
    if(matched, s.website, l.website) AS website,
    coalesce(l.website, s.website) AS website_fill_only
FROM ({{listings_clean}}) l LEFT JOIN newest s USING (match_key)
