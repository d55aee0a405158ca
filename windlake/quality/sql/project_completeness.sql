SELECT projeto, expected, received, round_even(100 * received / expected, 2) AS pct,
    100 * received / expected < 95 AS alert
FROM project_coverage
