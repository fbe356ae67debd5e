SELECT alterado_em::DATE AS dia, idcond,
       count(*) AS alteracoes,
       count(*) FILTER (operacao = 'I') AS emitidos,
       count(*) FILTER (operacao = 'D') AS excluidos,
       count(*) FILTER (pago) AS pagamentos,
       coalesce(sum(valorpagamento) FILTER (pago), 0) AS valor_pago,
       count(*) FILTER (recebido_em - alterado_em > INTERVAL 24 HOUR) AS tardios
FROM (SELECT DISTINCT *, operacao <> 'D' AND datapagamento IS NOT NULL AS pago
      FROM boleto_alteracoes)
LEFT JOIN (SELECT DISTINCT nossonumcnab, idcond FROM contas WHERE idcond IS NOT NULL)
    USING (nossonumcnab)
GROUP BY 1, 2
