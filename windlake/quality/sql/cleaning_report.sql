WITH counts (feed, n_raw, n_distinct, n_clean) AS (
    SELECT 'detalhamento', (SELECT count(*) FROM raw_plants),
        (SELECT count(*) FROM distinct_plants), (SELECT count(*) FROM clean_plants)
    UNION ALL
    SELECT 'usinas', (SELECT count(*) FROM raw_complexes),
        (SELECT count(*) FROM distinct_complexes), (SELECT count(*) FROM clean_complexes)
)
SELECT feed, n_raw AS rows_in, n_raw - n_distinct AS duplicates,
    n_distinct - n_clean AS invalid, n_clean AS rows_out
FROM counts
