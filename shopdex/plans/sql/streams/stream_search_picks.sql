SELECT query_key, search_id, count(url)::INTEGER AS candidates, min(url) FILTER (is_best) AS website
FROM (SELECT DISTINCT query_key, search_id FROM ({{latest_hits}}))
LEFT JOIN ({{search_candidates}}) USING (query_key)
GROUP BY query_key, search_id
