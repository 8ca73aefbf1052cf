WITH fields AS MATERIALIZED (SELECT DISTINCT pull_id, field FROM ({{feed_fields}})),
steps AS (
    SELECT pull_id, feed, lag(pull_id) OVER (PARTITION BY feed ORDER BY pulled_at, pull_id) AS previous_pull_id
    FROM feed_pulls SEMI JOIN fields USING (pull_id)
    QUALIFY previous_pull_id IS NOT NULL
),
either AS (
    SELECT steps.*, field, 'added' AS kind FROM steps JOIN fields USING (pull_id)
    UNION ALL
    SELECT steps.*, field, 'removed' FROM steps JOIN fields ON fields.pull_id = previous_pull_id
)
SELECT
    pull_id,
    field AS field_name,
    feed,
    previous_pull_id,
    min(kind) AS change_kind,
    field IN (
        'name', 'business_name', 'retailer_name', 'dispensary_name',
        'address', 'street_address', 'location_address', 'site_address',
        'city', 'municipality', 'town', 'state', 'st', 'zip', 'zipcode', 'postal_code',
        'phone', 'phone_number', 'telephone', 'website', 'website_url', 'url', 'location'
    ) AS is_known
FROM either
WHERE field IS NOT NULL
GROUP BY pull_id, field, feed, previous_pull_id
HAVING count(*) = 1
