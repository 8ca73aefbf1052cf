WITH runs AS MATERIALIZED ({{run_rows}})
SELECT
    source,
    match_key,
    CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    o.website AS old_website,
    n.website AS new_website,
    o.phone AS old_phone,
    n.phone AS new_phone
FROM (FROM runs WHERE age = 2) o FULL JOIN (FROM runs WHERE age = 1 AND run_no > 1) n USING (source, match_key)
WHERE change_kind != 'changed' OR o.website IS DISTINCT FROM n.website OR o.phone IS DISTINCT FROM n.phone
