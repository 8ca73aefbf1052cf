SELECT
    line,
    count(*) AS occurrences,
    (sum(count(*)) OVER ())::BIGINT AS total_lines,
    line IN ('get directions', 'directions', 'website', 'view website') AS is_button
FROM (SELECT lower(line) AS line FROM ({{tidy_elements}}) WHERE line IS NOT NULL)
GROUP BY line
QUALIFY occurrences >= 0.0015 * total_lines
