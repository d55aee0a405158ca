WITH stretches AS (
    SELECT core, slot + INTERVAL 30 MINUTE AS gap_start,
        lead(slot) OVER (PARTITION BY core ORDER BY slot) AS gap_end
    FROM (SELECT DISTINCT core, slot FROM valid_rows)
)
SELECT core, gap_start, gap_end, date_diff('minute', gap_start, gap_end) // 30 AS n_slots, projeto
FROM stretches LEFT JOIN registered USING (core) WHERE gap_end > gap_start
