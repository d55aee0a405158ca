-- Row sets that the definitions of the queries build on.
WITH
-- DuckDB has no NFKD. Stripping accents and spelling out Roman numerals covers the feeds' names.
name_keys AS (
    SELECT name, regexp_replace(
        strip_accents(replace(replace(replace(upper(name), 'Ⅰ', 'I'), 'Ⅱ', 'II'), 'Ⅲ', 'III')),
        '[^A-Z0-9]', '', 'g') AS name_key
    FROM (
        SELECT nom_conjuntousina AS name FROM plant_readings
        UNION SELECT nom_usina FROM complex_readings
    )
),
-- NaN is found by its text. Parquet statistics leave it out, so DuckDB may optimise isnan away.
raw_plants AS (
    SELECT ceg, nom_conjuntousina, id_subsistema, din_instante,
        if(val_ventoverificado::VARCHAR LIKE '%nan', NULL, val_ventoverificado)
            AS val_ventoverificado,
        if(flg_dadoventoinvalido::VARCHAR LIKE '%nan', NULL, flg_dadoventoinvalido)
            AS flg_dadoventoinvalido,
        if(val_geracaoestimada::VARCHAR LIKE '%nan', NULL, val_geracaoestimada)
            AS val_geracaoestimada,
        if(val_geracaoverificada::VARCHAR LIKE '%nan', NULL, val_geracaoverificada)
            AS val_geracaoverificada,
        file_month, name_key,
        nullif(regexp_extract(ceg, '[0-9]{6}-[0-9]'), '') AS core,
        strftime(din_instante, '%Y-%m') AS ano_mes,
        din_instante::DATE AS reading_date,
        time_bucket(INTERVAL 30 MINUTE, din_instante) AS slot
    FROM plant_readings LEFT JOIN name_keys ON nom_conjuntousina = name
),
raw_complexes AS (
    SELECT nom_usina, nom_estado, din_instante,
        if(val_geracaolimitada::VARCHAR LIKE '%nan', NULL, val_geracaolimitada)
            AS val_geracaolimitada,
        if(val_geracaoreferencia::VARCHAR LIKE '%nan', NULL, val_geracaoreferencia)
            AS val_geracaoreferencia,
        cod_razaorestricao, file_month, name_key,
        strftime(din_instante, '%Y-%m') AS ano_mes,
        din_instante::DATE AS reading_date,
        time_bucket(INTERVAL 30 MINUTE, din_instante) AS slot
    FROM complex_readings LEFT JOIN name_keys ON nom_usina = name
),
distinct_plants AS (SELECT DISTINCT * EXCLUDE (file_month) FROM raw_plants),
distinct_complexes AS (SELECT DISTINCT * EXCLUDE (file_month) FROM raw_complexes),
clean_plants AS (
    SELECT * REPLACE (
        coalesce(val_ventoverificado, 0) AS val_ventoverificado,
        coalesce(val_geracaoestimada, 0) AS val_geracaoestimada,
        coalesce(val_geracaoverificada, 0) AS val_geracaoverificada)
    FROM distinct_plants WHERE flg_dadoventoinvalido = 0
),
clean_complexes AS (
    SELECT * REPLACE (
        coalesce(val_geracaolimitada, 0) AS val_geracaolimitada,
        coalesce(val_geracaoreferencia, 0) AS val_geracaoreferencia)
    FROM distinct_complexes
),
restriction_rows AS (
    SELECT * FROM clean_complexes
    WHERE name_key IS NOT NULL AND din_instante IS NOT NULL AND cod_razaorestricao IS NOT NULL
),
registered AS (SELECT ceg AS core, projeto FROM plant_registry),
valid_rows AS (
    SELECT *, EXISTS (
        SELECT 1 FROM restriction_rows r
        WHERE r.name_key = p.name_key AND r.din_instante = p.din_instante) AS restricted
    FROM distinct_plants p
    WHERE flg_dadoventoinvalido = 0 AND core IS NOT NULL AND din_instante IS NOT NULL
),
portfolio AS (SELECT * FROM clean_plants JOIN registered USING (core)),
analytic AS (
    SELECT p.*, nom_estado, val_geracaolimitada, val_geracaoreferencia, cod_razaorestricao
    FROM portfolio p LEFT JOIN clean_complexes c
        ON p.name_key IS NOT DISTINCT FROM c.name_key
        AND p.din_instante IS NOT DISTINCT FROM c.din_instante
),

-- The warehouse
generation_facts AS (
    SELECT *, date_trunc('minute', din_instante) AS data_hora,
        strftime(din_instante, '%Y%m%d%H%M')::BIGINT AS fk_tempo
    FROM analytic WHERE din_instante IS NOT NULL
),
restriction_facts AS (
    SELECT DISTINCT data_hora, fk_tempo, ano_mes, nom_conjuntousina,
        val_geracaolimitada, val_geracaoreferencia, cod_razaorestricao
    FROM generation_facts
),
dim_conjunto AS (
    SELECT row_number() OVER (ORDER BY nom_conjuntousina NULLS FIRST) AS id_conjunto,
        nom_conjuntousina,
        first(nom_estado ORDER BY state_votes DESC, nom_estado) AS nom_estado,
        first(id_subsistema ORDER BY subsystem_votes DESC, id_subsistema) AS id_subsistema
    FROM (
        SELECT nom_conjuntousina, nom_estado, id_subsistema,
            count(nom_estado) OVER (PARTITION BY nom_conjuntousina, nom_estado) AS state_votes,
            count(id_subsistema)
                OVER (PARTITION BY nom_conjuntousina, id_subsistema) AS subsystem_votes
        FROM generation_facts
    )
    GROUP BY nom_conjuntousina
),
dim_spe AS (
    SELECT row_number() OVER (ORDER BY projeto, ceg) AS id_spe, ceg, projeto,
        id_conjunto AS fk_conjunto, nom_conjuntousina
    FROM (
        SELECT ceg, projeto,
            first(nom_conjuntousina ORDER BY votes DESC, nom_conjuntousina) AS complex_name
        FROM (
            SELECT ceg, projeto, nom_conjuntousina, count(nom_conjuntousina) AS votes
            FROM generation_facts GROUP BY ALL
        )
        GROUP BY ceg, projeto
    )
    JOIN dim_conjunto ON complex_name IS NOT DISTINCT FROM nom_conjuntousina
),
project_restriction_facts AS (
    SELECT projeto, f.*
    FROM restriction_facts f JOIN (SELECT DISTINCT projeto, nom_conjuntousina FROM dim_spe) p
        ON f.nom_conjuntousina IS NOT DISTINCT FROM p.nom_conjuntousina
),
project_coverage AS (
    SELECT projeto, count(*) AS received, count(DISTINCT ceg) * (
        SELECT 1 + date_diff('minute', min(data_hora), max(data_hora)) // 30
        FROM generation_facts) AS expected
    FROM generation_facts GROUP BY projeto
),

-- The published files and the report calls
csv_files AS (
    SELECT *, string_split(ltrim(header_text, chr(65279)), ';') AS header
    FROM feed_files WHERE feed IN ('detalhamento', 'usinas') AND file_name LIKE '%.csv'
),
csv_fields AS (
    SELECT line_id, file_name, feed, line_text, header, [
        CASE WHEN value NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
            THEN value END
        FOR value IN [
            CASE WHEN field LIKE '"%'
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                ELSE field END
            FOR field IN regexp_extract_all(';' || line_text, ';("(?:[^"]|"")*"?|[^;]*)', 1)
        ]
    ] AS fields
    FROM feed_lines JOIN csv_files USING (file_name) WHERE line_text <> ''
),
readable_instants AS (
    SELECT written, try_strptime(replace(written, 'T', ' '), [
        '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
        '%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S',
        '%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) AS instant
    FROM (
        SELECT fields[list_position(header, 'din_instante')] AS written FROM csv_fields
        UNION SELECT start_date FROM report_requests
        UNION SELECT end_date FROM report_requests
    )
),
csv_lines AS (
    SELECT f.*, instant, CASE
        WHEN len(fields) > len(header) THEN 'too_many_fields'
        WHEN written IS NOT NULL AND instant IS NULL THEN 'bad_instant'
        WHEN list_bool_or([
            NOT regexp_full_match(fields[list_position(header, name)],
                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            FOR name IN header IF regexp_matches(name, '^(val|flg)_')]) THEN 'bad_number'
        END AS cause
    FROM csv_fields f
    LEFT JOIN readable_instants ON written = fields[list_position(header, 'din_instante')]
),
report_calls AS (
    SELECT r.*, upper(project_id) AS projeto,
        coalesce(s.instant, '-infinity') AS period_start,
        coalesce(e.instant, 'infinity') AS period_end,
        (coalesce(start_date, '') <> '' AND s.instant IS NULL)
            OR (coalesce(end_date, '') <> '' AND e.instant IS NULL) AS bad_date
    FROM report_requests r
    LEFT JOIN readable_instants s ON s.written = start_date
    LEFT JOIN readable_instants e ON e.written = end_date
)
