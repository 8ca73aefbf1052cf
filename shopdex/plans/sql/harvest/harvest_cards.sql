WITH unsplit AS (
    SELECT
        capture_id, frame_no, marker_pos, website,
        coalesce(name, if(line_count >= 2, lines[1], NULL)) AS name,
        coalesce(address_line, lines[2]) AS address
    FROM ({{card_details}})
)
SELECT
    capture_id, frame_no, marker_pos, name, street, city, state, zip, website,
    NULL::VARCHAR AS phone, url AS source
FROM ({{address_parts}}) JOIN finder_captures USING (capture_id)
WHERE name IS NOT NULL AND coalesce(street, city) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY capture_id, lower(name), lower(street), lower(city) ORDER BY frame_no, marker_pos
) = 1
