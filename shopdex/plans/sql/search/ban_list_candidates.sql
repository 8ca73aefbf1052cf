WITH offers AS (SELECT *, url AS address FROM ({{search_candidates}}) WHERE NOT banned),
judged AS (
    WITH addressed AS (FROM offers)
    SELECT
        *,
        len([word FOR word IN regexp_extract_all(query_key, '[^{{SPACE}}]{4,}') IF contains(domain, word)]) = 0 AS unrelated
    FROM ({{url_forms}})
)
SELECT
    domain,
    count(DISTINCT query_key) AS queries,
    count(DISTINCT query_key) FILTER (unrelated) AS unrelated_queries,
    count(*) FILTER (unrelated AND is_best) AS unrelated_picks
FROM judged
GROUP BY domain
HAVING unrelated_queries >= 5
