SELECT seq, nossonumcnab, alterado_em,
       if(pago, 'correcao', 'estorno') AS tipo,
       lag(seq) OVER slip AS seq_anterior,
       lag(valorpagamento) OVER slip AS valor_anterior,
       valorpagamento AS valor_novo
FROM (SELECT DISTINCT *, operacao <> 'D' AND datapagamento IS NOT NULL AS pago
      FROM boleto_alteracoes
      WHERE nossonumcnab IS NOT NULL)
WINDOW slip AS (PARTITION BY nossonumcnab ORDER BY seq)
QUALIFY lag(pago) OVER slip AND (NOT pago OR valor_novo IS DISTINCT FROM valor_anterior)
