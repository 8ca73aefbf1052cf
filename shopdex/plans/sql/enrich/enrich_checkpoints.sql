SELECT
    batch_no,
    min(listing_id) AS first_listing_id,
    max(listing_id) AS last_listing_id,
    count(*) FILTER (website_changed OR phone_filled) AS changed,
    (sum(count(*)) OVER (ORDER BY batch_no))::BIGINT AS rows_done,
    (sum(changed) OVER (ORDER BY batch_no))::BIGINT AS changed_so_far
FROM (SELECT *, (row_number() OVER (ORDER BY listing_id) + 24) // 25 AS batch_no FROM ({{enrich_phones}}))
GROUP BY batch_no
