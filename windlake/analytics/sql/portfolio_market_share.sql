WITH totals AS (
    SELECT id_subsistema, ano_mes, count(DISTINCT core) AS market_plants,
        count(DISTINCT core) FILTER (projeto IS NOT NULL) AS portfolio_plants,
        sum(val_geracaoverificada) / 2 AS market_mwh,
        coalesce(sum(val_geracaoverificada) FILTER (projeto IS NOT NULL), 0) / 2 AS portfolio_mwh
    FROM clean_plants LEFT JOIN registered USING (core) WHERE din_instante IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * portfolio_mwh / nullif(market_mwh, 0) AS share_pct FROM totals
