SELECT idcond, resumo AS condominio, count(*) AS copies
FROM condominios
WHERE resumo IN ${entries}
GROUP BY ALL
