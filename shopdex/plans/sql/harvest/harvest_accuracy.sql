WITH harvested AS MATERIALIZED (
    WITH raw AS (
        SELECT 'harvest_cards' AS job, name, street, city FROM ({{harvest_cards}})
        UNION ALL SELECT 'harvest_best_frame', name, street, city FROM ({{harvest_best_frame}})
        UNION ALL SELECT 'harvest_strict_lines', name, street, city FROM ({{harvest_strict_lines}})
        UNION ALL SELECT 'harvest_medicinal_cards', name, street, city FROM ({{harvest_medicinal_cards}})
        UNION ALL SELECT 'harvest_medicinal_lines', name, street, city FROM ({{harvest_medicinal_lines}})
    )
    SELECT DISTINCT job, match_key, [lower(street), lower(city)] AS place
    FROM ({{cleaned}}) WHERE name || street || city IS NOT NULL
),
sheet AS MATERIALIZED (
    SELECT match_key, [lower(street), lower(city)] AS place, bool_or(upper(trim(shop_type, {{BLANKS}})) = 'M') AS is_medicinal
    FROM ({{clean_curated}}) WHERE name || street || city IS NOT NULL
    GROUP BY ALL
),
jobs(job) AS (
    VALUES ('harvest_cards'), ('harvest_best_frame'), ('harvest_strict_lines'),
        ('harvest_medicinal_cards'), ('harvest_medicinal_lines')
),
strangers AS (FROM harvested ANTI JOIN sheet USING (match_key)),
verdicts AS (
    SELECT
        j.job,
        CASE
            WHEN EXISTS (FROM harvested h WHERE h.job = j.job AND h.match_key = s.match_key) THEN 'found'
            WHEN EXISTS (FROM strangers h WHERE h.job = j.job AND h.place = s.place) THEN 'misnamed'
            ELSE 'missed'
        END AS verdict
    FROM jobs j, sheet s
    WHERE is_medicinal OR NOT contains(j.job, 'medicinal')
)
SELECT
    job,
    count(verdict) AS checked,
    count(*) FILTER (verdict = 'found') AS found,
    count(*) FILTER (verdict = 'misnamed') AS misnamed,
    count(*) FILTER (verdict = 'missed') AS missed,
    (SELECT count(*) FROM harvested h WHERE h.job = jobs.job) AS harvested,
    (SELECT count(*) FROM harvested h ANTI JOIN sheet USING (place) WHERE h.job = jobs.job) AS unchecked,
    found / nullif(checked, 0) AS found_rate
FROM jobs LEFT JOIN verdicts USING (job)
GROUP BY job
