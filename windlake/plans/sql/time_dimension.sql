SELECT DISTINCT fk_tempo AS id_tempo, data_hora,
    year(data_hora)::INT AS ano, month(data_hora)::INT AS mes, day(data_hora)::INT AS dia,
    hour(data_hora)::INT AS hora, minute(data_hora)::INT AS minuto
FROM generation_facts
