SELECT *, product(1 - pagos / em_risco) OVER (ORDER BY dias) AS sobrevivencia
FROM (
    SELECT dias,
           (sum(count(*)) OVER (ORDER BY dias DESC))::BIGINT AS em_risco,
           count(*) FILTER (pago) AS pagos,
           count(*) FILTER (pago IS NOT TRUE) AS censurados
    FROM (
        SELECT datapagamento <= DATE '2026-03-02' AS pago,
               (least(datapagamento, DATE '2026-03-02') - datavencimento)::INT AS dias
        FROM ${ledger}
        WHERE datavencimento < DATE '2026-03-02' AND (aberto OR datapagamento > datavencimento)
    )
    GROUP BY dias
)
