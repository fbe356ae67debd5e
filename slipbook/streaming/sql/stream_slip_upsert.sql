SELECT nossonumcnab, situacao, mesreferencia, datavencimento, datapagamento, valor, valorpagamento,
       seq, alterado_em, operacao = 'D' AS excluido
FROM boleto_alteracoes
WHERE nossonumcnab IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nossonumcnab ORDER BY seq DESC) = 1
