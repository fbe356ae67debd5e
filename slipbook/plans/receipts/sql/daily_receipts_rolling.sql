SELECT *,
       sum(recebido) OVER (PARTITION BY idcond ORDER BY dia RANGE INTERVAL 6 DAY PRECEDING)
           AS recebido_7d,
       sum(recebido) OVER (PARTITION BY idcond ORDER BY dia RANGE INTERVAL 29 DAY PRECEDING)
           AS recebido_30d,
       sum(recebido) OVER (PARTITION BY idcond, year(dia), month(dia) ORDER BY dia) AS recebido_mes
FROM (
    SELECT idcond, datapagamento AS dia, count(*) AS boletos, sum(valorpagamento) AS recebido
    FROM ${ledger}
    WHERE datapagamento IS NOT NULL AND valorpagamento IS NOT NULL
    GROUP BY 1, 2
)
