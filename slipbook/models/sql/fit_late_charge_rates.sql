SELECT idcond,
       count(*) AS boletos,
       avg(y) - avg(x) * covar_pop(x, y) / var_pop(x) AS fator_0,
       avg(y) + (30 - avg(x)) * covar_pop(x, y) / var_pop(x) AS fator_30
FROM (
    SELECT idcond, datapagamento - datavencimento AS x, valorpagamento::DOUBLE / valor::DOUBLE AS y
    FROM ${ledger}
    WHERE valor > 0 AND valorpagamento > valor
)
WHERE x BETWEEN 1 AND 365
GROUP BY idcond
HAVING count(*) >= 10 AND count(DISTINCT x) >= 2
