SELECT entrada, idcond, resumo AS condominio, count(*) AS copies
FROM condominios
JOIN ${entries} ON contains(resumo, entrada)
GROUP BY ALL
