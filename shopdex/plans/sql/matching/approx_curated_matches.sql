WITH keyed AS (
    SELECT listing_id, NULL AS curated_id, match_key FROM ({{listings_clean}}) WHERE name IS NOT NULL
    UNION ALL
    SELECT NULL, curated_id, match_key FROM ({{clean_curated}}) WHERE name IS NOT NULL
),
grams AS MATERIALIZED (
    SELECT listing_id, curated_id, match_key, len(grams) AS size, unnest(grams) AS gram
    FROM (
        SELECT *, list_distinct([substr(match_key, start, 3) FOR start IN range(1, length(match_key) - 1)]) AS grams
        FROM keyed
    )
)
SELECT l.listing_id, c.curated_id, count(*) / (l.size + c.size - count(*)) AS similarity
FROM grams l JOIN grams c USING (gram)
WHERE l.listing_id IS NOT NULL AND c.curated_id IS NOT NULL AND l.match_key != c.match_key
GROUP BY l.listing_id, c.curated_id, l.size, c.size
HAVING 5 * count(*) >= 4 * (l.size + c.size - count(*))
