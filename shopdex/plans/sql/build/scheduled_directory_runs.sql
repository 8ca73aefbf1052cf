WITH early_captures AS (FROM finder_captures WHERE captured_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'),
early_hits AS (FROM search_hits WHERE searched_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'),
early_fetches AS (FROM site_fetches WHERE fetched_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'),
first_run AS MATERIALIZED (
    WITH finder_captures AS (FROM early_captures),
    search_hits AS (FROM early_hits),
    site_fetches AS (FROM early_fetches),
    earlier_runs AS (FROM saved_listings LIMIT 0)
    SELECT TIMESTAMPTZ '2025-04-01 00:00:00+00' AS saved_at, * FROM ({{built_directory}})
),
second_run AS (
    WITH earlier_runs AS (
        SELECT row_number() OVER (ORDER BY capture_id, frame_no, pos) AS row_id, * FROM first_run
    )
    SELECT TIMESTAMPTZ '2025-07-01 00:00:00+00' AS saved_at, * FROM ({{built_directory}})
)
FROM first_run UNION ALL FROM second_run
