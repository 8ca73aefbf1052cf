WITH files AS (SELECT file_id AS id, body FROM listing_files),
raw AS (
    SELECT
        id AS file_id,
        record_no AS row_no,
        last(value ORDER BY field_no) FILTER (field = 'name') AS name,
        last(value ORDER BY field_no) FILTER (field = 'street') AS street,
        last(value ORDER BY field_no) FILTER (field = 'city') AS city,
        last(value ORDER BY field_no) FILTER (field = 'state') AS state,
        last(value ORDER BY field_no) FILTER (field = 'zip') AS zip,
        last(value ORDER BY field_no) FILTER (field = 'website') AS website,
        last(value ORDER BY field_no) FILTER (field = 'phone') AS phone,
        last(value ORDER BY field_no) FILTER (field = 'source') AS source
    FROM ({{csv_fields}})
    GROUP BY ALL
)
SELECT * EXCLUDE (match_key) FROM ({{cleaned}})
