WITH asking AS MATERIALIZED (
    WITH addressed AS (
        SELECT curated_id, name, city, website AS address
        FROM ({{clean_curated}})
        WHERE name IS NOT NULL AND website IS NOT NULL
    )
    SELECT curated_id, name, city, domain AS right_domain FROM ({{url_forms}})
),
judged AS (
    WITH addressed AS (SELECT *, url AS address FROM ({{search_choices}}))
    SELECT *, domain = right_domain AS is_right FROM ({{url_forms}})
)
SELECT
    curated_id,
    min(url) FILTER (is_best) AS picked,
    min(candidate_no) FILTER (is_right) AS right_no,
    CASE
        WHEN picked IS NULL THEN 'no_results'
        WHEN bool_or(is_best AND is_right) THEN 'right'
        WHEN bool_or(is_right) THEN 'passed_over'
        ELSE 'not_found'
    END AS verdict
FROM asking LEFT JOIN judged USING (curated_id)
GROUP BY curated_id
