-- Each element once, with line and link stripped and an empty line null.
SELECT DISTINCT
    capture_id, frame_no, pos, tag,
    nullif(trim(replace(line, chr(160), ' '), {{BLANKS}}), '') AS line,
    trim(href, {{BLANKS}}) AS href
FROM finder_elements
