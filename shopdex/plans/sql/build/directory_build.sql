WITH earlier_runs AS (FROM saved_listings LIMIT 0)
SELECT * EXCLUDE (found_by) FROM ({{built_directory}})
