-- Every field of every record of the pulls, the last of equal names only. A record without any
-- has one row with a null field.
WITH readable AS (
    SELECT pull_id, json_extract(try_cast(json_body AS JSON), '$[*]') AS objects
    FROM feed_pulls
    WHERE json_status = 200 AND json_type(try_cast(json_body AS JSON)) = 'ARRAY'
        AND len([o FOR o IN objects IF json_type(o) IS DISTINCT FROM 'OBJECT']) = 0
),
objects AS (
    SELECT pull_id, unnest(objects) AS record, generate_subscripts(objects, 1)::INTEGER AS record_no
    FROM readable
),
files AS (
    SELECT pull_id AS id, csv_body AS body
    FROM feed_pulls ANTI JOIN readable USING (pull_id)
    WHERE csv_status = 200
),
fields AS (
    SELECT
        pull_id, record_no, 'json' AS form, member.id AS field_no, lower(member.key) AS field,
        if(member.type IN ('OBJECT', 'ARRAY'), NULL, member.value ->> '$') AS value,
        if(member.type = 'OBJECT', member.value, NULL) AS nested
    FROM objects LEFT JOIN json_each(record) member ON true
    UNION ALL
    SELECT id, record_no, 'csv', field_no, field, value, NULL FROM ({{csv_fields}})
)
FROM fields
QUALIFY row_number() OVER (PARTITION BY pull_id, record_no, field ORDER BY field_no DESC) = 1
