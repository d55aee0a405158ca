WITH counts AS (
    SELECT (SELECT count(*) FROM portfolio) AS rows_before, count(*) AS rows_after,
        count(*) - count(val_geracaolimitada) AS unmatched
    FROM analytic
)
SELECT rows_before, rows_after, rows_before <> rows_after AS fan_out, unmatched,
    round_even(100 * unmatched / nullif(rows_after, 0), 2) AS unmatched_pct
FROM counts
