SELECT idcond, numloja,
       count(*) AS boletos,
       coalesce(sum(valor), 0) AS valor,
       min(datavencimento) AS vencimento_mais_antigo
FROM (
    SELECT DISTINCT slip.*, idcond, unidade AS numloja
    FROM ${merge_slip_changes} slip
    JOIN ${named_lines} USING (nossonumcnab)
    WHERE situacao = 10 AND datapagamento IS NULL
)
GROUP BY idcond, numloja
