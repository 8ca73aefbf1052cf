WITH runs AS MATERIALIZED ({{run_rows}}),
versions AS (
    SELECT source, match_key, website, phone, min(saved_at) AS valid_from, max(run_no) + 1 AS run_no, count(*) AS runs
    FROM (
        SELECT *, run_no - row_number() OVER (PARTITION BY source, match_key, website, phone ORDER BY run_no) AS stretch
        FROM runs
    )
    GROUP BY source, match_key, website, phone, stretch
)
SELECT source, match_key, valid_from, saved_at AS valid_to, website, phone, runs
FROM versions LEFT JOIN (SELECT DISTINCT source, run_no, saved_at FROM runs) USING (source, run_no)
