-- DuckDB's edit distance counts bytes, so each pair's characters are first mapped to single bytes.
WITH shops AS (
    SELECT listing_id, lower(name) AS name, lower(street) AS street, lower(city) AS city
    FROM ({{listings_dedupe}})
    WHERE street IS NOT NULL
),
pairs AS (
    SELECT
        l, r,
        array_to_string(list_distinct(string_split(l.name || l.street || r.name || r.street, '')), '') AS alphabet,
        array_to_string([chr(code::INTEGER) FOR code IN generate_series(1, length(alphabet))], '') AS bytes
    FROM shops l JOIN shops r ON l.city = r.city AND l.listing_id < r.listing_id
    WHERE levenshtein(l.street, r.street) <= 8 AND levenshtein(l.name, r.name) <= 8
)
SELECT
    l.listing_id AS left_id,
    r.listing_id AS right_id,
    levenshtein(translate(l.name, alphabet, bytes), translate(r.name, alphabet, bytes))::INTEGER AS name_distance,
    levenshtein(translate(l.street, alphabet, bytes), translate(r.street, alphabet, bytes))::INTEGER AS street_distance
FROM pairs
WHERE name_distance <= 2 AND street_distance <= 2
