-- The table "listing" with state, zip and phone in standard form where they allow it.
WITH judged AS (
    SELECT
        *,
        regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
        coalesce(regexp_full_match(digits, '1?[0-9]{10}'), false) AS phone_ok,
        coalesce(regexp_full_match(zip, '[0-9]{4,5}(\.0)?'), false) AS zip_ok
    FROM listing
)
SELECT * EXCLUDE (digits) REPLACE (
    coalesce(state, 'NJ') AS state,
    if(zip_ok, lpad(replace(zip, '.0', ''), 5, '0'), zip) AS zip,
    if(phone_ok, regexp_replace(right(digits, 10), '(...)(...)', '(\1) \2-'), phone) AS phone
)
FROM judged
