SELECT DISTINCT boleto.*, entrada, condominio, unidade
FROM boleto
JOIN ${named_lines} USING (nossonumcnab)
JOIN ${entries} ON contains(condominio, entrada)
WHERE situacao NOT IN (20, 30)
