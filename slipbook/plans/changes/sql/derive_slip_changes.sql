WITH gone AS (FROM boleto EXCEPT FROM boleto_posterior),
come AS (FROM boleto_posterior EXCEPT FROM boleto),
later AS (
    SELECT DISTINCT * FROM boleto_posterior
    WHERE nossonumcnab IN (SELECT nossonumcnab FROM gone UNION SELECT nossonumcnab FROM come)
),
changes AS (
    SELECT if(nossonumcnab IN (SELECT nossonumcnab FROM boleto), 'U', 'I') AS operacao, *,
           count(*) OVER (PARTITION BY nossonumcnab) > 1 AS em_conflito
    FROM later
    UNION ALL BY NAME
    SELECT DISTINCT 'D' AS operacao, nossonumcnab, false AS em_conflito
    FROM gone ANTI JOIN later USING (nossonumcnab) WHERE nossonumcnab IS NOT NULL
    UNION ALL BY NAME
    SELECT 'D' AS operacao, *, true AS em_conflito FROM gone WHERE nossonumcnab IS NULL
    UNION ALL BY NAME
    SELECT 'I' AS operacao, *, true AS em_conflito FROM come WHERE nossonumcnab IS NULL
)
SELECT row_number() OVER (
           ORDER BY nossonumcnab NULLS FIRST, situacao NULLS FIRST, mesreferencia NULLS FIRST,
                    datavencimento NULLS FIRST, datapagamento NULLS FIRST, valor NULLS FIRST,
                    valorpagamento NULLS FIRST
       ) AS seq,
       operacao,
       TIMESTAMP '2026-04-27 06:00:00' AS alterado_em,
       TIMESTAMP '2026-04-27 06:00:00' AS recebido_em,
       * EXCLUDE (operacao)
FROM changes
