WITH spellings AS (
    SELECT 'detalhamento' AS feed, nom_conjuntousina AS raw_name, name_key, count(*) AS n_rows
    FROM raw_plants GROUP BY ALL
    UNION ALL SELECT 'usinas', nom_usina, name_key, count(*) FROM raw_complexes GROUP BY ALL
)
SELECT *, EXISTS (SELECT 1 FROM spellings o WHERE o.name_key = s.name_key AND o.feed <> s.feed)
    AS in_other_feed
FROM spellings s WHERE raw_name IS NOT NULL
