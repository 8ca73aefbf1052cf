WITH flattened AS (
    SELECT
        page_id,
        [
            CASE
                WHEN regexp_matches(
                    token,
                    '(?i)^</?(address|article|br|div|footer|h[1-6]|header|li|main|nav|ol|p|section|table|title|tr|ul)([{{SPACE}}/>]|\z)'
                ) THEN chr(10)
                WHEN regexp_matches(token, '^<[A-Za-z/!]') THEN ''
                ELSE replace(token, chr(10), ' ')
            END
            FOR token IN regexp_extract_all(html, {{markup_pattern}} || '|[^<]+|<')
        ] AS pieces
    FROM pages
),
split AS (
    SELECT
        page_id,
        string_split(array_to_string(pieces, ''), chr(10))
            .list_transform(lambda encoded: trim(regexp_replace({{decoded}}, '[{{SPACE}}]+', ' ', 'g')))
            .list_filter(lambda line: line != '') AS lines
    FROM flattened
)
SELECT page_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line FROM split
