WITH reach AS (SELECT 3 AS back, 3 AS ahead, 'frame_ban' AS ban_list)
FROM ({{nearby_records}})
