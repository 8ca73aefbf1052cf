SELECT *, regexp_matches(href, '^https?://') AS is_http
FROM (
    SELECT fetch_id, generate_subscripts(links, 1)::INTEGER AS link_no, unnest(links) AS href
    FROM ({{parsed_fetches}})
)
