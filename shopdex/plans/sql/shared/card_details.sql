-- Every card with its lines and links in order, and what is picked from them.
WITH placed AS (
    SELECT
        *,
        min(pos) FILTER (tag IN ('a', 'button') AND contains(line, 'Get Directions'))
            OVER (PARTITION BY capture_id, frame_no ORDER BY pos DESC) AS marker_pos,
        href LIKE 'http%' AND NOT EXISTS (
            FROM host_rules WHERE list_name = 'card_ban' AND contains(lower(href), fragment)
        ) AS is_website
    FROM ({{tidy_elements}})
)
SELECT
    capture_id, frame_no, marker_pos,
    count(line) AS line_count,
    arg_min(line, pos)
        FILTER (lower(line) NOT IN ('get directions', 'directions', 'website', 'view website')) AS name,
    arg_min(line, pos) FILTER ({{is_address}}) AS address_line,
    arg_min(href, pos) FILTER (is_website) AS website,
    arg_max(href, pos) FILTER (href ILIKE 'tel:%') AS tel_link,
    list(line ORDER BY pos) FILTER (line IS NOT NULL) AS lines
FROM placed
WHERE marker_pos IS NOT NULL
GROUP BY ALL
