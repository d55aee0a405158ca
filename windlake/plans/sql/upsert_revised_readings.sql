SELECT core, din_instante, ceg, val_ventoverificado, flg_dadoventoinvalido,
    val_geracaoestimada, val_geracaoverificada, file_month
FROM raw_plants WHERE core IS NOT NULL AND din_instante IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY core, din_instante
    ORDER BY file_month DESC, val_geracaoverificada DESC NULLS LAST,
        val_geracaoestimada DESC NULLS LAST, val_ventoverificado DESC NULLS LAST,
        flg_dadoventoinvalido DESC NULLS LAST, ceg DESC)
