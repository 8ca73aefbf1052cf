WITH sites AS (
    SELECT canonical AS site
    FROM ({{canonical_urls}})
    WHERE NOT EXISTS (FROM host_rules WHERE list_name = 'directory' AND contains(host, fragment))
)
FROM ({{crawled}})
