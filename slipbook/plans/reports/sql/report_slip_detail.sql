SELECT entrada, condominio, unidade, mesreferencia,
       strftime(s.datavencimento, '%d/%m/%Y') AS datavencimento,
       strftime(s.datapagamento, '%d/%m/%Y') AS datapagamento,
       nossonumcnab, valor, valorpagamento, difvalor, tipodif, status,
       rank() OVER (PARTITION BY entrada ORDER BY unidade, s.datavencimento NULLS FIRST) AS posicao
FROM ${entry_slips} s
