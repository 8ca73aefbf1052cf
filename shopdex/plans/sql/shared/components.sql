-- The lowest id that each "listing_id" of the table "members" reaches through the table "links".
WITH RECURSIVE both_ways AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
labels(listing_id, lowest) USING KEY (listing_id) AS (
    SELECT listing_id, listing_id FROM members
    UNION ALL
    SELECT b, min(changed.lowest)
    FROM labels changed
    JOIN both_ways ON a = changed.listing_id
    JOIN recurring.labels known ON known.listing_id = b
    WHERE changed.lowest < known.lowest
    GROUP BY b
)
FROM labels
