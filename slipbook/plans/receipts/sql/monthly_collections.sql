WITH months AS (
    SELECT idcond, date_trunc('month', datavencimento)::DATE AS mes,
           count(*) AS boletos,
           coalesce(sum(valor), 0) AS faturado,
           coalesce(sum(valorpagamento) FILTER (datapagamento IS NOT NULL), 0) AS recebido,
           coalesce(sum(valor) FILTER (aberto), 0) AS em_aberto
    FROM ${ledger}
    WHERE datavencimento IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.*,
       m.recebido::DOUBLE / nullif(m.faturado, 0)::DOUBLE AS taxa,
       m.faturado::DOUBLE / nullif(earlier.faturado, 0)::DOUBLE AS razao_anual
FROM months m
LEFT JOIN months earlier ON earlier.idcond = m.idcond AND earlier.mes = m.mes - INTERVAL 12 MONTH
