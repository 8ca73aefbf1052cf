WITH winners AS (
    FROM ({{line_records}})
    WHERE frame_no >= 1 AND name IS NOT NULL AND coalesce(street, city) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY capture_id, frame_no, lower(name), lower(street) ORDER BY pos) = 1
),
best AS (
    SELECT capture_id, frame_no
    FROM winners
    GROUP BY capture_id, frame_no
    QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY count(*) DESC, frame_no DESC) = 1
)
SELECT winners.*, NULL::VARCHAR AS phone, url AS source
FROM winners JOIN best USING (capture_id, frame_no) JOIN finder_captures USING (capture_id)
