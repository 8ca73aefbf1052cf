WITH raw AS (FROM listings)
FROM ({{cleaned}})
