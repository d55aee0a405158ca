WITH RECURSIVE hosts AS (SELECT DISTINCT projeto, nullif(name_key, '') AS name_key FROM portfolio),
reachable (projeto, other) AS (
    SELECT projeto, projeto FROM hosts
    UNION
    SELECT r.projeto, b.projeto
    FROM reachable r JOIN hosts a ON r.other = a.projeto JOIN hosts b ON a.name_key = b.name_key
)
SELECT r.projeto, min(other) AS group_id, count(DISTINCT other) AS n_projects,
    count(DISTINCT name_key) AS n_complexes
FROM reachable r JOIN hosts h ON r.other = h.projeto GROUP BY ALL
