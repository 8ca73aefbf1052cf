-- Every good page with the foremost platform rule that one of its hosts matches, if any.
WITH hosts AS (
    SELECT
        page_key,
        regexp_extract_all(
            lower(regexp_replace(html, '(?s)<!--.*?(-->|\z)', '', 'g')), 'https?://([^/?#"''<>{{SPACE}}]+)', 1
        ) AS hosts
    FROM ({{good_pages}})
)
SELECT page_key, min(rule_id) AS page_rule
FROM hosts
LEFT JOIN (FROM host_rules WHERE list_name = 'platform')
    ON len([host FOR host IN hosts IF contains(host, fragment)]) > 0
GROUP BY page_key
