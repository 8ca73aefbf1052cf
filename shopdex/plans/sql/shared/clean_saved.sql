-- Saved rows with everything cleaned but the source, which names their run.
WITH raw AS (SELECT * RENAME (source AS run_source) FROM saved_listings)
SELECT * RENAME (run_source AS source) FROM ({{cleaned}})
