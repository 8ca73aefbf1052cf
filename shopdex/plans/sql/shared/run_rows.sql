-- The row that stands for each shop in each run, with the run's place in its source.
SELECT
    *,
    dense_rank() OVER (PARTITION BY source ORDER BY saved_at) AS run_no,
    dense_rank() OVER (PARTITION BY source ORDER BY saved_at DESC) AS age
FROM ({{clean_saved}})
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, saved_at, match_key ORDER BY row_id DESC) = 1
