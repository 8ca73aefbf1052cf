WITH RECURSIVE nodes AS MATERIALIZED (
    WITH addressed AS (SELECT page_key, links, first_phone, final_url AS address FROM ({{good_pages}}))
    FROM ({{url_forms}})
),
edges AS MATERIALIZED (
    WITH addressed AS (
        SELECT page_key, domain AS own_domain, if(href LIKE '/%', origin || href, href) AS address
        FROM (SELECT *, unnest(links) AS href FROM nodes)
        WHERE regexp_matches(href, '^(https?://|/([^/]|\z))')
    )
    SELECT page_key, rtrim(canonical, '/') AS target FROM ({{url_forms}}) WHERE domain = own_domain
),
reached(page_key, hops, phone) USING KEY (page_key) AS (
    SELECT page_key, 0, first_phone FROM nodes WHERE first_phone IS NOT NULL
    UNION ALL
    SELECT edges.page_key, min(hops) + 1, min(phone)
    FROM reached JOIN edges ON target = reached.page_key
    WHERE edges.page_key NOT IN (SELECT page_key FROM recurring.reached)
    GROUP BY edges.page_key
)
SELECT page_key, hops, phone FROM nodes LEFT JOIN reached USING (page_key)
