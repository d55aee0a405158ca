WITH in_feed AS (
    SELECT core, count(*) AS n, count(DISTINCT ceg) AS codes, max(din_instante) AS last_seen
    FROM raw_plants GROUP BY ALL
)
SELECT core, projeto,
    CASE WHEN core IS NULL THEN 'no_core' WHEN projeto IS NULL THEN 'unregistered'
        WHEN n IS NULL THEN 'silent' ELSE 'reporting' END AS status,
    coalesce(n, 0) AS n_rows, coalesce(codes, 0) AS n_codes, last_seen
FROM in_feed FULL JOIN registered USING (core)
