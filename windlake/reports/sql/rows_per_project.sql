SELECT projeto, count(*) AS n_rows FROM portfolio GROUP BY ALL
