WITH lines AS (
    SELECT *, fields[list_position(header, 'din_instante')] AS written,
        len(fields) > len(header) AS too_wide,
        coalesce(list_bool_or([
            NOT regexp_full_match(fields[list_position(header, name)],
                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            FOR name IN header IF regexp_matches(name, '^(val|flg)_')]), false) AS bad_number
    FROM csv_fields
),
quarantined AS (
    SELECT *, try_strptime(replace(written, 'T', ' '), [
        '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f',
        '%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M:%S.%f',
        '%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M:%S.%f']) AS instant
    FROM lines
    WHERE too_wide OR bad_number
        OR written <> coalesce(try_strptime(written, '%Y-%m-%d %H:%M:%S')::VARCHAR, '')
)
SELECT line_id, file_name,
    CASE WHEN too_wide THEN 'too_many_fields'
        WHEN written IS NOT NULL AND instant IS NULL THEN 'bad_instant'
        WHEN bad_number THEN 'bad_number' ELSE 'recovered' END AS outcome,
    if(outcome = 'recovered', instant, NULL) AS din_instante,
    if(outcome = 'recovered', try_cast(fields[list_position(header,
        if(feed = 'usinas', 'val_geracaolimitada', 'val_geracaoverificada'))] AS DOUBLE), NULL)
        AS value_mw
FROM quarantined
