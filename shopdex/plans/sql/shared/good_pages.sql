-- The current response for each address where it is a good one, with what its body shows.
SELECT r.page_key, r.fetch_id, r.final_url, p.html, p.links, p.first_phone
FROM ({{latest_responses}}) r JOIN ({{parsed_fetches}}) p USING (fetch_id)
WHERE r.ok
