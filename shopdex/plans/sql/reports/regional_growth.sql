WITH shops AS MATERIALIZED ({{daily_refresh_upsert}}),
runs AS (SELECT DISTINCT source, saved_at FROM ({{clean_saved}}) WHERE name IS NOT NULL),
events AS (
    SELECT city, first_seen AS moment, 1 AS change FROM shops
    UNION ALL
    SELECT city, (SELECT min(saved_at) FROM runs WHERE runs.source = shops.source AND saved_at > last_seen), -1
    FROM shops
    WHERE NOT active
),
monthly AS (
    SELECT
        coalesce(lower(city), '') AS city,
        date_trunc('month', make_timestamp(epoch_us(moment)))::DATE AS month_start,
        count(*) FILTER (change > 0) AS entered,
        count(*) FILTER (change < 0) AS departed
    FROM events
    GROUP BY ALL
)
SELECT *, (sum(entered - departed) OVER (PARTITION BY city ORDER BY month_start))::BIGINT AS listed
FROM monthly
