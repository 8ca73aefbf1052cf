WITH pages_seen AS MATERIALIZED ({{page_platforms}}),
matched AS (
    SELECT
        listing_id,
        website,
        (SELECT min(rule_id) FROM host_rules WHERE list_name = 'platform' AND contains(host, fragment)) AS own_rule,
        if(given.page_key IS NULL, base.page_rule, given.page_rule) AS page_rule
    FROM ({{listings_clean}})
    LEFT JOIN ({{canonical_urls}}) USING (listing_id)
    LEFT JOIN pages_seen given ON given.page_key = rtrim(canonical, '/')
    LEFT JOIN pages_seen base ON base.page_key = rtrim(origin, '/')
)
SELECT
    listing_id,
    website,
    platform,
    CASE WHEN own_rule IS NOT NULL THEN 'website' WHEN page_rule IS NOT NULL THEN 'page' END AS evidence
FROM matched LEFT JOIN host_rules ON rule_id = coalesce(own_rule, page_rule)
