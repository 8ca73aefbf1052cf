WITH bodies AS (
    SELECT * REPLACE (if(regexp_matches(html, 'Directions|Website'), html, NULL) AS html)
    FROM (SELECT DISTINCT * FROM detail_panels)
    QUALIFY row_number() OVER (PARTITION BY capture_id, frame_no, marker_pos ORDER BY panel_no) <= 20
),
banned AS (SELECT coalesce(list(fragment), []) AS fragments FROM host_rules WHERE list_name = 'panel_ban'),
panels AS (
    SELECT
        *,
        [
            href FOR href IN links
            IF href LIKE 'http%' AND len([f FOR f IN fragments IF contains(lower(href), f)]) = 0
        ][1] AS link
    FROM ({{parsed_pages}}), banned
)
SELECT
    capture_id, frame_no, marker_pos,
    any_value(link ORDER BY panel_no) AS website,
    min(panel_no) FILTER (link IS NOT NULL) AS website_panel,
    any_value(first_phone ORDER BY panel_no) AS phone,
    min(panel_no) FILTER (first_phone IS NOT NULL) AS phone_panel
FROM panels
GROUP BY ALL
