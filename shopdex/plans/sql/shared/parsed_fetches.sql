-- Each fetch once, with what its body shows.
WITH bodies AS (SELECT DISTINCT * FROM site_fetches)
FROM ({{parsed_pages}})
