SELECT
    listing_id,
    CASE
        WHEN name IS NULL THEN 'no_name'
        WHEN street IS NULL AND city IS NULL THEN 'no_place'
        WHEN lower(name) IN ('get directions', 'directions', 'website', 'view website') THEN 'name_is_button'
        WHEN {{is_address}} THEN 'name_is_address'
    END AS reason,
    reason IS NULL AS is_valid,
    reason IS NULL AND street IS NOT NULL AS is_strict
FROM (SELECT *, replace(name, chr(160), ' ') AS line FROM ({{listings_clean}}))
