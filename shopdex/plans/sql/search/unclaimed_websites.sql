WITH asking AS (
    SELECT listing_id, name, city FROM ({{listings_clean}}) WHERE website IS NULL AND name IS NOT NULL
),
owners AS MATERIALIZED (
    WITH addressed AS (SELECT name, website AS address FROM ({{clean_curated}}) WHERE website IS NOT NULL)
    SELECT DISTINCT lower(name) AS owner, domain AS owned FROM ({{url_forms}}) WHERE contains(domain, '.')
),
offered AS MATERIALIZED (FROM ({{search_choices}})),
links AS (
    WITH addressed AS (SELECT *, url AS address FROM offered)
    SELECT
        listing_id, candidate_no, url, is_best,
        CASE
            WHEN banned THEN 'banned'
            WHEN bool_or(owner = lower(name)) THEN 'own'
            WHEN count(owned) > 0 THEN 'rival'
            ELSE 'free'
        END AS kind
    FROM ({{url_forms}})
    LEFT JOIN owners ON if(ends_with(owned, '.'), starts_with(host, owned), ends_with('.' || host, '.' || owned))
    GROUP BY listing_id, candidate_no, url, is_best, banned
)
SELECT
    listing_id,
    first(url ORDER BY kind DESC, candidate_no) FILTER (kind IN ('own', 'free')) AS website,
    max(kind) FILTER (kind IN ('own', 'free')) AS standing,
    any_value(url) FILTER (is_best) AS top_result,
    count(*) FILTER (kind = 'rival') AS rival_links
FROM links
GROUP BY listing_id
