WITH RECURSIVE members AS (
    SELECT DISTINCT name_key, core FROM raw_plants WHERE name_key <> '' AND core IS NOT NULL
),
reachable (name_key, other) AS (
    SELECT name_key, name_key FROM members
    UNION
    SELECT r.name_key, b.name_key
    FROM reachable r JOIN members a ON r.other = a.name_key JOIN members b ON a.core = b.core
)
SELECT r.name_key, min(other) AS family_id, count(DISTINCT other) AS n_names,
    count(DISTINCT core) AS n_plants
FROM reachable r JOIN members m ON r.other = m.name_key GROUP BY ALL
