WITH counted AS (
    SELECT capture_id, frame_no, 'raw' AS kind FROM finder_elements
    UNION ALL SELECT capture_id, frame_no, if(line IS NULL, 'blank', 'line') FROM ({{tidy_elements}})
    UNION ALL SELECT capture_id, frame_no, if(state IS NULL, 'unparsed', 'parsed') FROM ({{address_lines}})
    UNION ALL SELECT capture_id, frame_no, 'card' FROM ({{finder_cards}})
    UNION ALL SELECT capture_id, frame_no, 'link' FROM ({{external_links}})
)
SELECT
    capture_id,
    frame_no,
    count(*) FILTER (kind = 'raw') AS raw_rows,
    count(*) FILTER (kind IN ('blank', 'line')) AS elements,
    count(*) FILTER (kind = 'line') AS line_count,
    count(*) FILTER (kind IN ('unparsed', 'parsed')) AS address_count,
    count(*) FILTER (kind = 'parsed') AS parsed_count,
    count(*) FILTER (kind = 'card') AS card_count,
    count(*) FILTER (kind = 'link') AS link_count
FROM counted
GROUP BY ALL
