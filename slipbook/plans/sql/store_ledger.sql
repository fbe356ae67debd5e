SELECT CASE WHEN aberto THEN 'aberto' WHEN datapagamento IS NOT NULL THEN 'pago' ELSE 'outro' END
           AS estado,
       count(*) AS boletos,
       coalesce(sum(valor), 0) AS valor,
       coalesce(sum(valorpagamento), 0) AS valorpagamento
FROM ${ledger}
GROUP BY estado
