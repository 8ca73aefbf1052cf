WITH lacking AS (
    SELECT listing_id, phone, if(length(letters) >= 4, letters, NULL) AS slug
    FROM (SELECT *, regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS letters FROM ({{listings_clean}}))
    WHERE website IS NULL
),
websites AS MATERIALIZED (
    SELECT listing_id, arg_min(page_key, turn) AS website
    FROM (FROM lacking, (VALUES (1, '.example.com'), (2, '.example.org'), (3, '.example.net')) e(turn, ending))
    JOIN ({{latest_responses}}) ON ok AND page_key = 'https://' || slug || ending
    GROUP BY listing_id
)
SELECT listing_id, slug, website AS guess, final_site AS website, coalesce(l.phone, v.phone) AS phone
FROM lacking l LEFT JOIN websites USING (listing_id) LEFT JOIN ({{home_visits}}) v USING (website)
