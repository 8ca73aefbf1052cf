WITH asked AS (
    SELECT query_key, unnest(list_distinct(regexp_extract_all(query_key, '[\pL\p{Nd}]+'))) AS word
    FROM (SELECT DISTINCT lower(trim(query_text, {{BLANKS}})) AS query_key FROM search_hits)
),
shops AS (
    SELECT listing_id, list_distinct(regexp_extract_all(lower(concat_ws(' ', name, city)), '[\pL\p{Nd}]+')) AS words
    FROM ({{listings_dedupe}})
    WHERE regexp_matches(name, '[\pL\p{Nd}]')
)
SELECT
    query_key,
    (row_number() OVER (PARTITION BY query_key ORDER BY matched_words DESC, listing_id))::INTEGER AS result_no,
    listing_id,
    matched_words
FROM asked JOIN (SELECT listing_id, len(words)::INTEGER AS matched_words, unnest(words) AS word FROM shops) USING (word)
GROUP BY query_key, listing_id, matched_words
HAVING count(*) = matched_words
QUALIFY result_no <= 5
