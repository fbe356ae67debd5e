WITH changes AS (SELECT DISTINCT * FROM boleto_alteracoes WHERE nossonumcnab IS NOT NULL)
SELECT i.seq, i.nossonumcnab,
       i.alterado_em AS emitido_em,
       p.alterado_em AS pago_em,
       p.valorpagamento,
       CASE WHEN p.seq IS NOT NULL THEN 'pago'
            WHEN (SELECT max(alterado_em) FROM changes) > i.alterado_em + INTERVAL 720 HOUR
                THEN 'expirado'
            ELSE 'aguardando'
       END AS estado
FROM changes i
LEFT JOIN changes p
       ON p.nossonumcnab = i.nossonumcnab
      AND p.seq > i.seq
      AND p.operacao = 'U'
      AND p.datapagamento IS NOT NULL
      AND p.alterado_em BETWEEN i.alterado_em AND i.alterado_em + INTERVAL 720 HOUR
WHERE i.operacao = 'I'
QUALIFY row_number() OVER (PARTITION BY i.seq ORDER BY p.seq) = 1
