WITH wanted AS (
    SELECT feed, strftime(month_start, '%Y-%m') AS load_month
    FROM (
        SELECT feed, unnest(generate_series(
            DATE '2025-10-01', DATE '2026-03-01', INTERVAL 1 MONTH)) AS month_start
        FROM (VALUES ('detalhamento'), ('usinas')) feeds (feed)
    )
)
SELECT w.feed, load_month, file_name,
    CASE WHEN file_name IS NULL THEN 'unavailable'
        WHEN published_at < '2026-01-10' THEN 'skipped' ELSE 'landed' END AS status,
    (SELECT count(*) FROM feed_lines l WHERE l.file_name = f.file_name) AS n_lines
FROM wanted w LEFT JOIN csv_files f
    ON w.feed = f.feed AND load_month = strftime(file_month, '%Y-%m')
