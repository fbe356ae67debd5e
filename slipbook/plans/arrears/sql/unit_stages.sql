-- Each unit's stage of arrears on the first day of each month and of the month after.
SELECT *, lead(de) OVER (PARTITION BY idcond, numloja ORDER BY mes) AS para
FROM (
    SELECT idcond, numloja, mes,
           max(CASE WHEN (aberto OR datapagamento >= mes) IS NOT TRUE THEN 0
                    WHEN mes - datavencimento > 90 THEN 4
                    WHEN mes - datavencimento > 60 THEN 3
                    WHEN mes - datavencimento > 30 THEN 2
                    WHEN mes - datavencimento > 0 THEN 1
                    ELSE 0
               END) AS de
    FROM (
        SELECT *,
               unnest(generate_series(DATE '2024-02-01', DATE '2026-03-01', INTERVAL 1 MONTH))::DATE
                   AS mes
        FROM ${ledger}
    )
    GROUP BY idcond, numloja, mes
)
