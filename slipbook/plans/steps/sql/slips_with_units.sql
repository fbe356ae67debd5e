SELECT idcond, unidade AS numloja, boleto.*, condominio, count(*) AS copies
FROM boleto
JOIN ${named_lines} USING (nossonumcnab)
GROUP BY ALL
