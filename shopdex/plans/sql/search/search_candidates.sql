WITH links AS (
    FROM ({{latest_hits}})
    WHERE href LIKE 'http%' AND layout IN ('new', 'classic')
    QUALIFY layout = 'new' OR count(*) FILTER (layout = 'new') OVER (PARTITION BY query_key) < 2
),
addressed AS (
    SELECT query_key, href AS address, row_number() OVER (PARTITION BY query_key ORDER BY layout DESC, pos) AS place
    FROM links
    QUALIFY place <= 10
),
candidates AS (
    SELECT
        query_key,
        (row_number() OVER (PARTITION BY query_key ORDER BY min(place)))::INTEGER AS candidate_no,
        canonical AS url,
        EXISTS (FROM host_rules WHERE list_name = 'search_ban' AND contains(host, fragment)) AS banned
    FROM ({{url_forms}})
    GROUP BY query_key, canonical, host
)
SELECT *, row_number() OVER (PARTITION BY query_key ORDER BY banned, candidate_no) = 1 AS is_best
FROM candidates
