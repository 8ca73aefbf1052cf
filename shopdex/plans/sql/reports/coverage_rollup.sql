WITH types AS (
    SELECT match_key, string_agg(DISTINCT letter, '' ORDER BY letter DESC) AS letters
    FROM (SELECT match_key, upper(trim(shop_type, {{BLANKS}})) AS letter FROM ({{clean_curated}}))
    WHERE letter IN ('R', 'M')
    GROUP BY match_key
),
shops AS (
    SELECT coalesce(lower(city), '') AS town, coalesce(letters, 'unknown') AS kind, website, phone
    FROM ({{listings_clean}})
    SEMI JOIN ({{listings_dedupe}}) USING (listing_id)
    LEFT JOIN types USING (match_key)
)
SELECT
    coalesce(town, 'ALL') AS city,
    coalesce(kind, 'ALL') AS shop_type,
    count(*) AS shops,
    count(website) AS with_website,
    count(phone) AS with_phone,
    count(website) / count(*) AS website_rate,
    count(phone) / count(*) AS phone_rate
FROM shops
GROUP BY ROLLUP (town, kind)
HAVING count(*) > 0
