WITH lines AS (
    SELECT
        *,
        regexp_extract(
            line,
            '^([\pL\pN_.\-#&'' ]+[0-9][\pL\pN_.\-#&'' ]*),[{{SPACE}}]*([A-Za-z.\- &''()]+),[{{SPACE}}]*(NJ)[{{SPACE}}]*([0-9]{5})?\z',
            ['street', 'city', 'state', 'zip']
        ) AS part,
        if(part['state'] = 'NJ', NULL, line) AS other_line
    FROM ({{tidy_elements}})
    WHERE line IS NOT NULL
),
records AS (
    SELECT
        capture_id, frame_no, pos,
        last_value(other_line IGNORE NULLS) OVER (
            PARTITION BY capture_id, frame_no ORDER BY pos ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
        ) AS name,
        part.street, part.city, part.state, nullif(part.zip, '') AS zip
    FROM lines
    QUALIFY other_line IS NULL
),
full_top_pages AS (
    SELECT capture_id
    FROM (SELECT DISTINCT capture_id, lower(name), lower(street) FROM records WHERE frame_no = 0)
    GROUP BY capture_id
    HAVING count(*) >= 10
),
shops AS (
    FROM records
    WHERE name IS NOT NULL AND (frame_no = 0 OR capture_id NOT IN (FROM full_top_pages))
    QUALIFY row_number() OVER (PARTITION BY capture_id, lower(name), lower(street) ORDER BY frame_no, pos) = 1
),
offers AS (
    SELECT
        *,
        len([
            word FOR word IN regexp_extract_all(name, '[^{{SPACE}}]{4,}')
            IF contains(lower(href), lower(word))
        ]) > 0 AS fits
    FROM shops LEFT JOIN ({{external_links}}) USING (capture_id, frame_no)
)
SELECT
    capture_id, frame_no, pos, name, street, city, state, zip,
    first(href ORDER BY fits DESC, link_no) AS website,
    NULL::VARCHAR AS phone, url AS source
FROM offers JOIN finder_captures USING (capture_id)
GROUP BY ALL
