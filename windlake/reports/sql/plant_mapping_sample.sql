SELECT DISTINCT nom_conjuntousina, ceg, projeto FROM portfolio
ORDER BY ceg, nom_conjuntousina NULLS LAST LIMIT 15
