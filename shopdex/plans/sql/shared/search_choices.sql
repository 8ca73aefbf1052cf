-- The table "asking" with a row for each candidate of its first query, else of its second.
WITH queries AS (
    SELECT *, lower(concat_ws(' ', name, city, ending)) AS query_key
    FROM asking, (VALUES ('first_query', 'NJ dispensary'), ('second_query', 'New Jersey cannabis')) q(query, ending)
)
FROM queries JOIN ({{search_candidates}}) USING (query_key)
QUALIFY query = min(query) OVER (PARTITION BY name, city)
