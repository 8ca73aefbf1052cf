SELECT
    make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date,
    count(*) AS fetches,
    count(DISTINCT url) AS urls,
    count(*) FILTER (status < 400) AS ok_fetches,
    sum(coalesce(strlen(html), 0))::BIGINT AS html_bytes
FROM (SELECT DISTINCT * FROM site_fetches)
GROUP BY ALL
