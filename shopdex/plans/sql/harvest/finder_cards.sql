SELECT capture_id, frame_no, marker_pos, line_count, name, address_line, website
FROM ({{card_details}})
