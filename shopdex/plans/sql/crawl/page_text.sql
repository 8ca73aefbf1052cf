SELECT fetch_id, visible_text FROM ({{parsed_fetches}}) WHERE html IS NOT NULL
