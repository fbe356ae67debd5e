SELECT idcond, numloja, mesreferencia, valor,
       count(DISTINCT nossonumcnab) AS boletos,
       count(DISTINCT nossonumcnab) FILTER (datapagamento IS NOT NULL) AS pagos,
       count(DISTINCT nossonumcnab) FILTER (aberto) AS abertos,
       min(nossonumcnab) AS primeiro,
       max(nossonumcnab) AS ultimo
FROM ${ledger}
WHERE mesreferencia IS NOT NULL AND valor IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING boletos >= 2
