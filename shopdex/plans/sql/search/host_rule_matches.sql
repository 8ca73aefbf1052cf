WITH hosts AS (
    WITH addressed AS (
        SELECT DISTINCT search_id, layout, pos, href AS address
        FROM search_hits
        WHERE starts_with(href, 'http')
    )
    SELECT host, count(*) AS hits FROM ({{url_forms}}) GROUP BY host
),
claimed AS (
    WITH addressed AS (SELECT website AS address FROM ({{clean_curated}}) WHERE website IS NOT NULL)
    SELECT domain FROM ({{url_forms}}) WHERE contains(domain, '.')
),
rules AS (
    SELECT list_name, fragment FROM host_rules UNION SELECT 'claimed', domain FROM claimed
)
SELECT
    host,
    list_name,
    fragment,
    if(
        ends_with(fragment, '.'),
        starts_with(host, fragment),
        host = fragment OR ends_with(host, '.' || fragment)
    ) AS strict,
    hits
FROM hosts JOIN rules ON contains(host, fragment)
WHERE fragment != ''
