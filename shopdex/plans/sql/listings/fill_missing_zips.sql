WITH listing AS ({{listings_clean}}),
shops AS MATERIALIZED ({{standardized}}),
usual AS (
    SELECT town, zip AS usual_zip
    FROM (SELECT DISTINCT lower(city) AS town, lower(street), zip FROM shops WHERE zip_ok AND street IS NOT NULL)
    GROUP BY town, zip
    QUALIFY count(*) > 1 AND 10 * count(*) >= 9 * sum(count(*)) OVER (PARTITION BY town)
)
SELECT listing_id, coalesce(shops.zip, usual_zip) AS zip, shops.zip IS NULL AND usual_zip IS NOT NULL AS zip_filled
FROM shops LEFT JOIN usual ON town = lower(city)
