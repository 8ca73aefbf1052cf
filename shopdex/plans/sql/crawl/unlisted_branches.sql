WITH own_pages AS MATERIALIZED (
    WITH addressed AS (SELECT fetch_id AS page_id, page_key, html, final_url AS address FROM ({{good_pages}}))
    SELECT page_id, page_key, html, domain
    FROM ({{url_forms}})
    WHERE contains(html, 'NJ')
        AND NOT EXISTS (FROM host_rules WHERE list_name = 'search_ban' AND contains(host, fragment))
),
whole_lines AS (
    WITH pages AS (FROM own_pages)
    SELECT
        page_key,
        domain,
        if(
            regexp_full_match(line, '[A-Za-z''. -]+, ?NJ( ?[0-9]{5})?(-[0-9]{4})?'),
            rtrim(lag(line) OVER (PARTITION BY page_id ORDER BY line_no), ',') || ', ' || line,
            line
        ) AS whole
    FROM ({{page_lines}}) JOIN own_pages USING (page_id)
),
unsplit AS (
    SELECT page_key, domain, regexp_replace(unnest(regexp_extract_all(
        whole,
        '((^|[^\w.:/#-])[0-9]{1,6}([A-Za-z]|-[0-9]{1,3})?( ([\p{Lu}0-9#][^ ,]*|of|the)){1,7}'
        || '|^[0-9]{1,6}([A-Za-z]|-[0-9]{1,3})?( \pL[^ ,]*){1,7})'
        || '(,? (?i:(suite|ste|unit|apt|floor|bldg)\b\.?|#) ?[\w-]+)? ?, ?[A-Za-z''. -]+, ?NJ\b( ?[0-9]{5})?'
    )), '^[^0-9]', '') AS address
    FROM whole_lines
),
branches AS (
    WITH raw AS (SELECT *, NULL::VARCHAR AS name FROM ({{address_parts}}))
    SELECT *, {{building_key}} AS building FROM ({{cleaned}})
),
listed AS (SELECT city, {{building_key}} AS building FROM ({{listings_clean}}))
SELECT domain, street, city, state, zip, page_key
FROM branches b
WHERE street IS NOT NULL AND city IS NOT NULL AND NOT EXISTS (
    FROM listed l WHERE l.building = b.building AND lower(l.city) = lower(b.city)
)
QUALIFY row_number() OVER (PARTITION BY domain, building, lower(city) ORDER BY page_key, address) = 1
