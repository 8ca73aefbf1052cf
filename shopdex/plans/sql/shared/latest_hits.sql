-- The distinct hits of each query's latest search.
FROM (SELECT DISTINCT *, lower(trim(query_text, {{BLANKS}})) AS query_key FROM search_hits)
QUALIFY rank() OVER (PARTITION BY query_key ORDER BY searched_at DESC, search_id DESC) = 1
