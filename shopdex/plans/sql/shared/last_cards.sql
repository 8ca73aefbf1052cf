-- Of the table "cards", the last one seen for each shop.
WITH unsplit AS (SELECT *, address_line AS address FROM cards),
raw AS (
    SELECT
        capture_id, frame_no, marker_pos, name, split_street AS street, split_city AS city,
        {name: name, street: split_street, city: split_city, website: website, phone: phone} AS card
    FROM ({{address_parts}})
    WHERE name IS NOT NULL OR split_street IS NOT NULL
)
SELECT match_key, card.*, capture_id
FROM ({{cleaned}}) JOIN finder_captures USING (capture_id)
QUALIFY row_number() OVER (
    PARTITION BY match_key ORDER BY captured_at DESC, capture_id DESC, frame_no DESC, marker_pos DESC
) = 1
