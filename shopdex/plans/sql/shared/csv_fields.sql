-- Every field of every data record in the table "files" ("id", "body"), named by its header.
WITH tokens AS (
    SELECT
        id,
        regexp_extract_all(
            regexp_replace(body, '^\x{feff}', '') || chr(10), '(?:"(?:[^"]|"")*")?[^,\n]*[,\n]'
        ) AS tokens
    FROM files
    WHERE len(regexp_extract_all(body, '"')) % 2 = 0
),
placed AS (
    SELECT
        *,
        count(*) FILTER (suffix(token, chr(10))) OVER (
            PARTITION BY id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line_no,
        regexp_replace(token, '(,|\r?\n)\z', '') AS text,
        regexp_extract(text, '(?s)^(?:"((?:[^"]|"")*)")?(.*)', ['quoted', 'bare']) AS part
    FROM (SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM tokens)
),
records AS (
    SELECT
        id,
        (row_number() OVER (PARTITION BY id ORDER BY line_no) - 1)::INTEGER AS record_no,
        list(concat(replace(part.quoted, '""', '"'), part.bare) ORDER BY token_no) AS fields
    FROM placed
    GROUP BY id, line_no
    HAVING count(*) > 1 OR min(text) != ''
)
SELECT id, record_no, field_no, lower(trim(header, {{BLANKS}})) AS field, fields[field_no] AS value
FROM records
JOIN (
    SELECT id, unnest(fields) AS header, generate_subscripts(fields, 1) AS field_no
    FROM records
    WHERE record_no = 0
) USING (id)
WHERE record_no > 0
