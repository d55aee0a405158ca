WITH layouts AS (
    SELECT file_name, header,
        if(feed = 'usinas',
            ['nom_usina', 'nom_estado', 'din_instante', 'val_geracaolimitada',
                'val_geracaoreferencia', 'cod_razaorestricao'],
            ['ceg', 'nom_conjuntousina', 'id_subsistema', 'din_instante', 'val_ventoverificado',
                'flg_dadoventoinvalido', 'val_geracaoestimada', 'val_geracaoverificada']
        ) AS expected
    FROM csv_files
),
names AS (SELECT *, unnest(list_distinct(header || expected)) AS column_name FROM layouts)
SELECT file_name, column_name,
    if(list_contains(header, column_name), 'extra', 'missing') AS finding,
    (SELECT count(*) FROM feed_lines l WHERE l.file_name = n.file_name AND line_text <> '')
        AS n_lines
FROM names n WHERE list_contains(header, column_name) <> list_contains(expected, column_name)
