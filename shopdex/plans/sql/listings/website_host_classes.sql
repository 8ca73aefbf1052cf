WITH rules AS (
    FROM host_rules
    JOIN (
        VALUES ('directory', 'directory', 1), ('social', 'social', 2), ('search_ban', 'banned', 3)
    ) classes(list_name, class, precedence) USING (list_name)
)
SELECT
    host,
    listing_count,
    coalesce(arg_min(class, precedence), 'brand') AS host_class,
    coalesce(
        arg_min(class, precedence)
            FILTER (if(suffix(fragment, '.'), prefix(host, fragment), suffix('.' || host, '.' || fragment))),
        'brand'
    ) AS strict_class
FROM (SELECT host, count(*) AS listing_count FROM ({{canonical_urls}}) GROUP BY host)
LEFT JOIN rules ON contains(host, fragment)
GROUP BY host, listing_count
