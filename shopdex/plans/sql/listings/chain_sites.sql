WITH shops AS (
    SELECT domain, lower(name) AS name, lower(street) AS street, lower(city) AS city
    FROM ({{listings_clean}}) JOIN ({{canonical_urls}}) USING (listing_id)
    WHERE street IS NOT NULL AND city IS NOT NULL AND contains(domain, '.')
        AND NOT EXISTS (FROM host_rules WHERE list_name = 'search_ban' AND contains(host, fragment))
)
SELECT
    domain,
    count(*) AS listing_count,
    count(DISTINCT (street, city)) AS addresses,
    count(DISTINCT city) AS cities,
    first(name ORDER BY uses DESC, name) AS common_name
FROM (SELECT *, count(name) OVER (PARTITION BY domain, name) AS uses FROM shops)
GROUP BY domain
HAVING addresses >= 2
