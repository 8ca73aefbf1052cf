WITH cards AS (
    SELECT
        *,
        coalesce(
            nullif(regexp_replace(tel_link, '[^0-9+]', '', 'g'), ''),
            nullif(regexp_extract(array_to_string(lines, ' '), {{phone_pattern}}), '')
        ) AS phone
    FROM ({{card_details}})
    WHERE name IS NOT NULL AND address_line IS NOT NULL
)
FROM ({{last_cards}})
