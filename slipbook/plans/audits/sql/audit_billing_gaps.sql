WITH months AS (
    SELECT idcond, numloja, date_trunc('month', datavencimento)::DATE AS mes,
           coalesce(sum(valor), 0) AS valor
    FROM ${ledger}
    WHERE datavencimento IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT idcond, numloja,
       (anterior + INTERVAL 1 MONTH)::DATE AS inicio,
       (mes - INTERVAL 1 MONTH)::DATE AS fim,
       (date_diff('month', anterior, mes) - 1)::INT AS meses,
       valor_anterior
FROM (
    SELECT *, lag(mes) OVER unit AS anterior, lag(valor) OVER unit AS valor_anterior
    FROM months
    WINDOW unit AS (PARTITION BY idcond, numloja ORDER BY mes)
)
WHERE meses >= 1
