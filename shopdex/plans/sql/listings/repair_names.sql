WITH checked AS (
    SELECT
        lower(street) AS street_key,
        lower(city) AS city_key,
        count(DISTINCT lower(name)) AS names,
        arg_min(name, curated_id) AS checked_name
    FROM ({{clean_curated}})
    WHERE name IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        CASE
            WHEN lower(name) NOT IN ('get directions', 'directions', 'website', 'view website') THEN 'kept'
            WHEN names = 1 THEN 'repaired'
            WHEN names > 1 THEN 'ambiguous'
            ELSE 'unknown'
        END AS outcome
    FROM ({{listings_clean}}) LEFT JOIN checked ON street_key = lower(street) AND city_key = lower(city)
)
SELECT listing_id, name AS old_name, if(outcome = 'repaired', checked_name, name) AS name, outcome
FROM judged
