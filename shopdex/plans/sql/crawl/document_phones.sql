WITH mentions AS (
    SELECT doc_id, unnest(found) AS written, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, {{phone_pattern}}) AS found FROM documents)
)
SELECT
    doc_id,
    regexp_replace(right(regexp_replace(written, '[^0-9]', '', 'g'), 10), '(...)(...)', '(\1) \2-') AS phone,
    count(*) AS mentions,
    arg_min(written, place) AS first_raw
FROM mentions
GROUP BY ALL
