-- Frames are read like links, so they are renamed to links after the real ones are put aside.
WITH bodies AS (
    SELECT
        page_key,
        final_url,
        html
            .regexp_replace('(?i)<a', '<other', 'g').regexp_replace('(?i)href([{{SPACE}}]*=)', 'other\1', 'g')
            .regexp_replace('(?i)<iframe', '<a', 'g').regexp_replace('(?i)src([{{SPACE}}]*=)', 'href\1', 'g') AS html
    FROM ({{good_pages}})
),
frames AS (
    WITH addressed AS (SELECT page_key, links, final_url, final_url AS address FROM ({{parsed_pages}}))
    SELECT
        page_key, origin AS base, domain AS own_domain,
        regexp_replace(final_url, '^(?i:https?://)?[^/?#]*', '') AS below,
        generate_subscripts(links, 1)::INTEGER AS frame_no, unnest(links) AS src
    FROM ({{url_forms}})
),
joined AS (
    SELECT
        *,
        CASE
            WHEN regexp_matches(src, '^(?i)https?://') THEN lower(src[:5]) || src[6:]
            WHEN regexp_matches(src, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN NULL
            WHEN src LIKE '//%' THEN split_part(base, '/', 1) || src
            WHEN src LIKE '/%' THEN base || src
            WHEN src LIKE '?%' THEN base || regexp_extract(below, '^[^?#]*') || src
            WHEN src LIKE '#%' THEN base || split_part(below, '#', 1) || src
            ELSE base || regexp_extract(below, '^([^?#]*)/', 1) || '/' || src
        END AS target
    FROM frames
),
addressed AS (
    SELECT
        *,
        regexp_extract(target, '^https?://[^/?#]*') || list_reduce(
            regexp_extract(target, '^https?://[^/?#]*([^?#]*)', 1).regexp_replace('(/\.\.?)$', '\1/').string_split('/'),
            lambda path, step: CASE step
                WHEN '.' THEN path WHEN '..' THEN regexp_replace(path, '/[^/]*$', '') ELSE path || '/' || step
            END
        ) || regexp_extract(target, '(?s)[?#].*') AS address
    FROM joined
)
SELECT page_key, frame_no, src, address, domain != own_domain AS is_external FROM ({{url_forms}})
