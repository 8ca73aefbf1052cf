SELECT
    match_key, saved_at AS first_seen, name, street, city, source,
    match_key IN (SELECT match_key FROM ({{clean_curated}})) AS is_curated
FROM ({{clean_saved}})
WHERE name IS NOT NULL AND coalesce(street, city) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY saved_at, row_id) = 1
