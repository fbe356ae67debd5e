SELECT CASE
           WHEN situacao IS NULL OR situacao IN (20, 30) THEN 'situacao_excluida'
           WHEN (nossonumcnab IN (SELECT nossonumcnab FROM contas)) IS NOT TRUE THEN 'sem_conta'
           WHEN (nossonumcnab IN (SELECT nossonumcnab FROM contas JOIN condominios USING (idcond)))
               IS NOT TRUE THEN 'sem_condominio'
           WHEN (nossonumcnab IN (SELECT nossonumcnab FROM ${named_lines}))
               IS NOT TRUE THEN 'sem_loja'
           WHEN (nossonumcnab IN (SELECT nossonumcnab
                                  FROM ${named_lines}
                                  JOIN ${entries} ON contains(condominio, entrada)))
               IS NOT TRUE THEN 'fora_da_lista'
           WHEN if(datapagamento IS NULL, situacao <> 10, valorpagamento IS NULL)
               THEN 'nem_pago_nem_aberto'
           ELSE 'no_relatorio'
       END AS motivo,
       count(*) AS boletos,
       coalesce(sum(boleto.valor), 0) AS valor,
       coalesce(sum(boleto.valor) FILTER (situacao = 10 AND datapagamento IS NULL), 0)
           AS valor_em_aberto
FROM boleto
GROUP BY 1
