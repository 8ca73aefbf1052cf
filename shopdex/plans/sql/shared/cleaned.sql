-- The table "raw" with its listing columns cleaned and the match key added.
SELECT *, concat(lower(name), '|', lower(street), '|', lower(city)) AS match_key
FROM (
    SELECT
        COLUMNS(lambda c: NOT regexp_full_match(c, 'name|street|city|state|zip|website|phone|source')),
        list_filter(
            [trim(COLUMNS('^(name|street|city|state|zip|website|phone|source)$'), {{BLANKS}})],
            lambda text: lower(text) NOT IN ('', 'nan', 'none')
        )[1] AS '\1'
    FROM raw
)
