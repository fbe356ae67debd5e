-- Every distinct reportable slip, once for each registered unit that it bills.
SELECT DISTINCT boleto.*, idcond, numloja, situacao = 10 AND datapagamento IS NULL AS aberto
FROM boleto
JOIN contas USING (nossonumcnab)
JOIN condominios USING (idcond)
JOIN lojas USING (idcond, numloja)
WHERE situacao NOT IN (20, 30)
