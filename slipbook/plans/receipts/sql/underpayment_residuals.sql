SELECT idcond, numloja,
       count(falta) AS boletos,
       coalesce(sum(falta) FILTER (datapagamento < datavencimento), 0) AS falta_antecipada,
       coalesce(sum(falta) FILTER ((datapagamento < datavencimento) IS NOT TRUE), 0)
           AS falta_restante,
       max(falta)::DECIMAL(38, 4) AS maior_falta,
       NOT bool_or(aberto) AS consta_adimplente
FROM (
    SELECT *, CASE WHEN datapagamento IS NOT NULL AND valorpagamento < valor
                   THEN valor - valorpagamento END AS falta
    FROM ${ledger}
)
GROUP BY idcond, numloja
HAVING count(falta) > 0
