WITH RECURSIVE homes AS (
    WITH addressed AS (SELECT page_key AS address, final_url FROM ({{latest_responses}}) WHERE ok)
    SELECT address AS home, final_url FROM ({{url_forms}}) WHERE origin = address
),
moves AS MATERIALIZED (
    WITH addressed AS (SELECT home, final_url AS address FROM homes)
    SELECT home, origin AS target FROM ({{url_forms}}) WHERE origin != home
),
walks AS (
    SELECT home AS origin, target, [home] AS visited FROM moves
    UNION ALL
    SELECT origin, moves.target, list_append(visited, home)
    FROM walks JOIN moves ON home = walks.target
    WHERE NOT list_contains(visited, home)
),
ended AS (FROM walks WHERE target NOT IN (SELECT home FROM moves))
SELECT home AS origin, ended.target AS final_origin, len(visited)::INTEGER AS hops, visited IS NULL AS loops
FROM moves LEFT JOIN ended ON origin = home
