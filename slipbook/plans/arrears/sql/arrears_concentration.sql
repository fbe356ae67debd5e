SELECT * EXCLUDE (total),
       CASE WHEN (acumulado - valor) * 5 < total * 4 THEN 'A'
            WHEN (acumulado - valor) * 20 < total * 19 THEN 'B'
            ELSE 'C'
       END AS classe
FROM (
    SELECT idcond, numloja, valor,
           row_number() OVER by_debt AS posicao,
           sum(valor) OVER by_debt AS acumulado,
           sum(valor) OVER () AS total
    FROM ${debtors}
    WINDOW by_debt AS (ORDER BY valor DESC, idcond, numloja)
)
