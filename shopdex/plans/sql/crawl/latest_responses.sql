SELECT
    rtrim(url, '/') AS page_key,
    fetch_id,
    fetched_at,
    status,
    coalesce(status < 400, false) AS ok,
    coalesce(nullif(trim(final_url, {{BLANKS}}), ''), url) AS final_url
FROM site_fetches
QUALIFY row_number() OVER (PARTITION BY rtrim(url, '/') ORDER BY fetched_at DESC, fetch_id DESC) = 1
