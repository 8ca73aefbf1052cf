WITH pressed AS (
    SELECT capture_id, coalesce(array_to_string([lower(s.caption) FOR s IN switches IF s.pressed], '|'), '') AS captions
    FROM finder_captures
)
SELECT
    capture_id,
    regexp_matches(captions, 'medicinal|medical|alternative treatment|atc') AS medicinal_on,
    regexp_matches(captions, 'adult-use|adult use|recreational') AS adult_use_on,
    CASE
        WHEN medicinal_on AND adult_use_on THEN 'both'
        WHEN medicinal_on THEN 'medicinal'
        WHEN adult_use_on THEN 'adult_use'
        ELSE 'default'
    END AS category
FROM pressed
