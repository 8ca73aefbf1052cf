WITH websites AS (SELECT website FROM ({{listings_clean}})),
findings AS ({{home_visits}})
FROM ({{findings_applied}})
