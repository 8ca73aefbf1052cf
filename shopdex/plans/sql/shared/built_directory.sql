-- A build on top of the table "earlier_runs".
-- Each stage reads the one before under the name "listings".
WITH harvested AS MATERIALIZED (
    SELECT h.*, row_number() OVER (ORDER BY capture_id, pos) AS listing_id
    FROM ({{harvest_best_frame}}) h JOIN finder_captures USING (capture_id)
    QUALIFY rank() OVER (PARTITION BY url ORDER BY captured_at DESC, capture_id DESC) = 1
),
searched AS MATERIALIZED (
    WITH listings AS (FROM harvested), saved_listings AS (FROM earlier_runs)
    FROM ({{find_websites}})
),
enriched AS MATERIALIZED (
    WITH listings AS (FROM searched)
    FROM ({{enrich_phones}})
),
detected AS (
    WITH listings AS (FROM enriched)
    FROM ({{detect_menu_platforms}})
)
SELECT
    capture_id, frame_no, pos,
    e.name, e.street, e.city, e.state, e.zip, e.website, e.phone, e.source, platform, s.found_by
FROM harvested JOIN searched s USING (listing_id) JOIN enriched e USING (listing_id) JOIN detected USING (listing_id)
