WITH calendar AS (
    SELECT *, unnest(generate_series(DATE '2025-10-01', DATE '2026-03-31', INTERVAL 1 DAY))::DATE
        AS reading_date
    FROM registered
),
counted AS (
    SELECT core, reading_date, projeto, count(DISTINCT slot) AS n_slots
    FROM calendar LEFT JOIN valid_rows USING (core, reading_date) GROUP BY ALL
)
SELECT *, 100 * n_slots / 48 AS pct, 100 * n_slots / 48 < 95 AS alert FROM counted
