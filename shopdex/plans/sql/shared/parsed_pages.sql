-- The table "bodies" with the text, links and phones of its column "html" added.
WITH tokens AS (
    SELECT
        *,
        [
            trim(regexp_replace({{decoded}}, '[{{SPACE}}]+', ' ', 'g'))
            FOR encoded IN [regexp_replace(html, {{markup_pattern}}, ' ', 'g')]
        ][1] AS visible_text,
        [
            regexp_extract_all(
                rtrim(tag[3:], '>'),
                '[^{{SPACE}}/][^{{SPACE}}/=]*(?:[{{SPACE}}]*=[{{SPACE}}]*(?:"[^"]*"?|''[^'']*''?|[^{{SPACE}}]*))?'
            ).list_filter(lambda pair: regexp_matches(pair, '(?i)^href(?:[{{SPACE}}=]|\z)'))[1]
            FOR tag IN regexp_extract_all(html, {{markup_pattern}})
            IF regexp_matches(tag, '^<[aA][{{SPACE}}/]')
        ] AS href_attributes
    FROM bodies
),
read AS (
    SELECT
        * EXCLUDE (href_attributes),
        href_attributes
            .list_transform(lambda pair: regexp_extract(pair, '(?s)=[{{SPACE}}]*(.*)', 1))
            .list_filter(lambda text: regexp_full_match(text, '(?s)".*"|''.*''|[^"''].*'))
            .list_transform(lambda text: if(text[1] IN ('"', ''''), text[2:-2], text))
            .list_transform(lambda encoded: trim({{decoded}}, {{BLANKS}}))
            .list_filter(lambda href: href != '') AS links
    FROM tokens
)
SELECT
    *,
    [
        regexp_replace(right(digits, 10), '(...)(...)', '(\1) \2-')
        FOR digits IN [regexp_replace(href, '[^0-9]', '', 'g') FOR href IN links IF href LIKE 'tel:%']
        IF regexp_full_match(digits, '1?[0-9]{10}')
    ] AS tel_phones,
    [
        regexp_replace(right(regexp_replace(written, '[^0-9]', '', 'g'), 10), '(...)(...)', '(\1) \2-')
        FOR written IN regexp_extract_all(visible_text, {{phone_pattern}})
    ] AS text_phones,
    coalesce(tel_phones[1], text_phones[1]) AS first_phone
FROM read
