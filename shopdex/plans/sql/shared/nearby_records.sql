-- A record for every address line. The one row of "reach" gives "back", "ahead" and "ban_list".
WITH elements AS MATERIALIZED ({{tidy_elements}}),
in_context AS (
    SELECT
        capture_id, frame_no, pos, line,
        last_value(if(length(line) > 2 AND lower(line) NOT LIKE '%dispensary%', line, NULL) IGNORE NULLS)
            OVER (in_frame ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS name,
        lower(string_agg(line, ' ') OVER (in_frame ROWS BETWEEN back PRECEDING AND ahead FOLLOWING)) AS block
    FROM elements, reach
    WHERE line IS NOT NULL
    WINDOW in_frame AS (PARTITION BY capture_id, frame_no ORDER BY pos)
),
unsplit AS (SELECT *, line AS address FROM in_context WHERE {{is_address}}),
links AS (
    SELECT
        capture_id, frame_no, pos, href,
        split_part(regexp_replace(lower(href), '^https?://(www\.)?', ''), '/', 1) AS domain
    FROM elements, reach
    WHERE href LIKE 'http%'
        AND NOT EXISTS (FROM host_rules WHERE list_name = ban_list AND contains(lower(href), fragment))
)
SELECT r.capture_id, r.frame_no, r.pos, name, street, city, state, zip, arg_min(href, l.pos) AS website
FROM ({{address_parts}}) r
LEFT JOIN links l
    ON l.capture_id = r.capture_id AND l.frame_no = r.frame_no
    AND l.domain != '' AND contains(r.block, l.domain)
GROUP BY ALL
