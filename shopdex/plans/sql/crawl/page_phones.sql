WITH candidates AS (
    SELECT
        fetch_id,
        len(tel_phones) AS tel_count,
        unnest(tel_phones || text_phones) AS phone,
        generate_subscripts(tel_phones || text_phones, 1) AS place
    FROM ({{parsed_fetches}})
)
SELECT
    fetch_id,
    phone,
    (row_number() OVER (PARTITION BY fetch_id ORDER BY min(place)))::INTEGER AS phone_no,
    bool_or(place <= tel_count) AS in_tel,
    bool_or(place > tel_count) AS in_text
FROM candidates
GROUP BY fetch_id, phone
