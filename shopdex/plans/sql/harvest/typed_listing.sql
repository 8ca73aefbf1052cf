WITH typed AS (
    SELECT h.*, if(category = 'medicinal', 'M', 'R') AS shop_type
    FROM ({{harvest_cards}}) h
    JOIN ({{capture_categories}}) USING (capture_id)
    JOIN finder_captures USING (capture_id)
    WHERE category != 'both'
    QUALIFY rank() OVER (PARTITION BY url, shop_type ORDER BY captured_at DESC, capture_id DESC) = 1
)
SELECT
    *,
    count(DISTINCT shop_type) OVER (PARTITION BY source, lower(name), lower(street), lower(city)) = 2 AS in_both
FROM typed
