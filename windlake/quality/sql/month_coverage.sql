WITH delivered AS (
    SELECT 'detalhamento' AS feed, file_month FROM plant_readings
    UNION ALL SELECT 'usinas', file_month FROM complex_readings
),
expected AS (
    SELECT feed, unnest(generate_series(
        DATE '2025-10-01', DATE '2026-03-01', INTERVAL 1 MONTH)) AS month_start
    FROM (VALUES ('detalhamento'), ('usinas')) feeds (feed)
)
SELECT e.feed, strftime(month_start, '%Y-%m') AS load_month,
    count(file_month) AS n_rows, count(file_month) = 0 AS is_missing
FROM expected e LEFT JOIN delivered d
    ON e.feed = d.feed AND date_trunc('month', file_month) = month_start
GROUP BY ALL
