SELECT
    source,
    match_key,
    last(COLUMNS('^(name|street|city|state|zip)$') ORDER BY saved_at, row_id) AS '\1',
    any_value(website ORDER BY saved_at DESC, row_id DESC) AS website,
    any_value(phone ORDER BY saved_at DESC, row_id DESC) AS phone,
    min(saved_at) AS first_seen,
    max(saved_at) AS last_seen,
    max(saved_at) = max(max(saved_at)) OVER (PARTITION BY source) AS active
FROM ({{clean_saved}})
WHERE name IS NOT NULL
GROUP BY source, match_key
