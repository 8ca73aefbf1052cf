-- The table "unsplit" with the parts of its column "address" added.
WITH matched AS (
    SELECT
        *,
        regexp_extract(
            address,
            '^(.+?)[{{SPACE}}]*,[{{SPACE}}]*([A-Za-z''.\-{{SPACE}}]+)[{{SPACE}}]*,[{{SPACE}}]*(NJ)[{{SPACE}}]*([0-9]{5})?',
            ['street', 'city', 'state', 'zip']
        ) AS part
    FROM unsplit
)
SELECT
    * EXCLUDE (part),
    nullif(trim(part.street, ' ,'), '') AS street,
    nullif(trim(part.city, ' ,'), '') AS city,
    nullif(part.state, '') AS state,
    nullif(part.zip, '') AS zip,
    nullif(trim(string_split(address, ',')[1], {{BLANKS}}), '') AS split_street,
    nullif(trim(string_split(address, ',')[-2], {{BLANKS}}), '') AS split_city
FROM matched
