WITH newest AS (
    SELECT capture_id
    FROM finder_captures JOIN ({{capture_categories}}) USING (capture_id)
    WHERE category = 'medicinal'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, capture_id DESC) = 1
)
FROM ({{harvest_cards}}) SEMI JOIN newest USING (capture_id)
