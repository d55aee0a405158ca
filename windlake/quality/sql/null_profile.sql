WITH plant_counts AS (
    UNPIVOT (
        SELECT 'detalhamento' AS feed, count(*) AS n_rows,
            count(COLUMNS('^(ceg$|nom_|id_|din_|val_|flg_)'))
        FROM raw_plants
    ) ON COLUMNS(* EXCLUDE (feed, n_rows)) INTO NAME column_name VALUE n_present
),
complex_counts AS (
    UNPIVOT (
        SELECT 'usinas' AS feed, count(*) AS n_rows, count(COLUMNS('^(nom_|din_|val_|cod_)'))
        FROM raw_complexes
    ) ON COLUMNS(* EXCLUDE (feed, n_rows)) INTO NAME column_name VALUE n_present
)
SELECT feed, column_name, n_rows - n_present AS n_null,
    round_even(100 * (n_rows - n_present) / n_rows, 2) AS null_pct
FROM (SELECT * FROM plant_counts UNION ALL SELECT * FROM complex_counts) WHERE n_present < n_rows
