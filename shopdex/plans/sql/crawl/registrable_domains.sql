WITH addressed AS (
    SELECT website AS address FROM ({{listings_clean}})
    UNION SELECT href FROM search_hits WHERE starts_with(href, 'http')
    UNION SELECT url FROM site_fetches
    UNION SELECT final_url FROM site_fetches
),
names AS (
    SELECT DISTINCT host, string_split(host, '.') AS labels
    FROM ({{url_forms}})
    WHERE regexp_full_match(host, '[^.:@{{SPACE}}]+(\.[^.:@{{SPACE}}]+)+')
        AND NOT regexp_matches(host, '\.[0-9]+\z')
),
suffixes AS (
    SELECT host, array_to_string(labels[cut + 1:], '.') AS suffix, labels[cut] AS label_before
    FROM (SELECT *, unnest(range(1, len(labels))) AS cut FROM names)
),
shared AS (
    SELECT suffix
    FROM suffixes
    GROUP BY suffix
    HAVING NOT contains(suffix, '.') OR count(DISTINCT label_before) >= 10
),
sites AS (
    SELECT host, suffix AS shared_suffix, label_before || '.' || suffix AS site_domain
    FROM suffixes JOIN shared USING (suffix)
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY length(suffix) DESC) = 1
)
SELECT *, count(*) OVER (PARTITION BY site_domain) AS site_hosts FROM sites
