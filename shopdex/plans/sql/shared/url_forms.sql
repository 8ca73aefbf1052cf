-- The table "addressed" with the forms of its column "address" added.
WITH stripped AS (
    SELECT *, trim(address, {{BLANKS}}) AS bare FROM addressed
),
parts AS (
    SELECT
        * EXCLUDE (bare),
        if(lower(bare) LIKE 'http://%', 'http://', 'https://') AS scheme,
        regexp_extract(bare, '^(?:[hH][tT][tT][pP][sS]?://)?([^/?#]*)([^?#]*)', ['authority', 'path']) AS part
    FROM stripped
),
paths AS (
    SELECT *, regexp_replace(part.path, ';[^/]*\z', '') AS url_path FROM parts
)
SELECT
    * EXCLUDE (scheme, part, url_path),
    scheme || part.authority AS origin,
    origin || url_path AS canonical_slash,
    origin || if(url_path = '/', '/', regexp_replace(url_path, '/\z', '')) AS canonical,
    lower(part.authority) AS host,
    regexp_replace(lower(part.authority), '^www\.', '') AS domain
FROM paths
