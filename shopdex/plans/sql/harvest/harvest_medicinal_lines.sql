WITH reach AS (SELECT 4 AS back, 5 AS ahead, 'line_ban' AS ban_list)
SELECT capture_id, pos, name, street, city, state, zip, website, NULL::VARCHAR AS phone, url AS source
FROM ({{nearby_records}})
JOIN ({{capture_categories}}) USING (capture_id)
JOIN finder_captures USING (capture_id)
WHERE medicinal_on AND frame_no = 0 AND name IS NOT NULL AND coalesce(street, city) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY capture_id, lower(name), lower(street) ORDER BY pos) = 1
