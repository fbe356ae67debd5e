SELECT *, NULL::BIGINT AS seq FROM boleto ANTI JOIN boleto_alteracoes USING (nossonumcnab)
UNION ALL BY NAME
SELECT * EXCLUDE (operacao, alterado_em, recebido_em)
FROM boleto_alteracoes
WHERE nossonumcnab IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nossonumcnab ORDER BY seq DESC) = 1 AND operacao <> 'D'
