SELECT idcond, boleto.*, numloja, resumo AS condominio, count(*) AS copies
FROM boleto
JOIN contas USING (nossonumcnab)
JOIN condominios USING (idcond)
GROUP BY ALL
