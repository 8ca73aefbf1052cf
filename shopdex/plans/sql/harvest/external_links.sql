SELECT
    capture_id,
    frame_no,
    row_number() OVER (PARTITION BY capture_id, frame_no ORDER BY min(pos)) AS link_no,
    href,
    min(pos) AS first_pos,
    count(*) AS occurrences
FROM ({{tidy_elements}})
WHERE href LIKE 'http%'
    AND NOT EXISTS (FROM host_rules WHERE list_name = 'line_ban' AND contains(href, fragment))
GROUP BY capture_id, frame_no, href
