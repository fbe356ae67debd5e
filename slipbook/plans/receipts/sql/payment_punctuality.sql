SELECT * EXCLUDE (delays),
       list_avg(delays) AS atraso_medio,
       delays[(atrasados + 1) // 2]::INT AS atraso_p50,
       delays[(9 * atrasados + 9) // 10]::INT AS atraso_p90
FROM (
    SELECT idcond,
           count(*) FILTER (delay <= 0) AS no_prazo,
           count(*) FILTER (delay > 0) AS atrasados,
           count(*) FILTER (delay > 0 AND valorpagamento <= valor) AS atrasados_sem_juros,
           list(delay ORDER BY delay) FILTER (delay > 0) AS delays
    FROM (SELECT *, datapagamento - datavencimento AS delay FROM ${ledger})
    WHERE delay IS NOT NULL
    GROUP BY idcond
)
