WITH cards AS (
    SELECT capture_id, frame_no, marker_pos, name, address_line, p.website, p.phone
    FROM ({{finder_cards}}) JOIN ({{panel_contacts}}) p USING (capture_id, frame_no, marker_pos)
    WHERE coalesce(p.website, p.phone) IS NOT NULL
),
contacts AS ({{last_cards}})
FROM ({{contacts_applied}})
