WITH members AS MATERIALIZED ({{listings_clean}}),
traits AS (
    SELECT listing_id, ['phone', phone] AS trait
    FROM ({{listings_standardize}})
    WHERE phone_ok AND phone != '(000) 000-0000'
    UNION ALL
    SELECT listing_id, ['domain', domain]
    FROM ({{canonical_urls}})
    WHERE contains(domain, '.')
        AND NOT EXISTS (FROM host_rules WHERE list_name = 'search_ban' AND contains(host, fragment))
    UNION ALL
    SELECT listing_id, ['identity', lower(name), lower(street)]
    FROM members
    WHERE name IS NOT NULL AND street IS NOT NULL
),
links AS (SELECT listing_id AS a, min(listing_id) OVER (PARTITION BY trait) AS b FROM traits)
SELECT listing_id, lowest AS group_id, count(*) OVER (PARTITION BY lowest) AS group_size
FROM ({{components}})
