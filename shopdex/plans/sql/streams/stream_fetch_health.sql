SELECT
    lower(trim(host, {{BLANKS}})) AS host,
    make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date,
    count(*) AS fetches,
    count(*) FILTER (status < 400) AS ok_fetches,
    count(*) FILTER (status IN (403, 429)) AS blocked,
    count(*) FILTER (status >= 400 AND status NOT IN (403, 429)) AS other_errors,
    count(*) FILTER (status IS NULL) AS no_answer,
    max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM site_fetches)
GROUP BY ALL
