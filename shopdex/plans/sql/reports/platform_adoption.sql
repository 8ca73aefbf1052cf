WITH counts AS (
    SELECT coalesce(town, 'ALL') AS city, platform, count(*) AS shops
    FROM (SELECT listing_id, coalesce(lower(city), '') AS town FROM ({{listings_dedupe}}))
    JOIN ({{detect_menu_platforms}}) USING (listing_id)
    GROUP BY platform, ROLLUP (town)
)
SELECT
    city,
    coalesce(counts.platform, 'undetected') AS platform,
    shops,
    shops / sum(shops) OVER (PARTITION BY city) AS shop_share,
    if(
        counts.platform IS NULL, NULL, rank() OVER (PARTITION BY city, counts.platform IS NULL ORDER BY shops DESC)
    )::INTEGER AS platform_rank
FROM counts
