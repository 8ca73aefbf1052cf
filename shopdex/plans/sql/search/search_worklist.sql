WITH searched AS (SELECT query_key, candidates FROM ({{stream_search_picks}})),
lacking AS (
    SELECT
        listing_id,
        concat_ws(' ', name, city, 'NJ dispensary') AS first_query,
        concat_ws(' ', name, city, 'New Jersey cannabis') AS second_query
    FROM ({{listings_clean}}) JOIN ({{resume_websites}}) r USING (listing_id)
    WHERE name IS NOT NULL AND r.website IS NULL
)
SELECT
    lacking.*,
    CASE
        WHEN one.query_key IS NULL THEN first_query
        WHEN one.candidates = 0 AND two.query_key IS NULL THEN second_query
    END AS next_query
FROM lacking
LEFT JOIN searched one ON one.query_key = lower(first_query)
LEFT JOIN searched two ON two.query_key = lower(second_query)
