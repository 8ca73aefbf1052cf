WITH unsplit AS (
    SELECT capture_id, frame_no, pos, line AS address FROM ({{tidy_elements}}) WHERE {{is_address}}
)
SELECT * RENAME (address AS line) FROM ({{address_parts}})
