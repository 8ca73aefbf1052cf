-- The hand-checked sheet, cleaned.
WITH raw AS (FROM curated_listings)
FROM ({{cleaned}})
