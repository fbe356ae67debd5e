WITH changes AS (
    SELECT * EXCLUDE (seq, alterado_em, recebido_em),
           (row_number() OVER slip)::INT AS versao,
           alterado_em AS valido_de,
           lead(alterado_em) OVER slip AS valido_ate
    FROM (SELECT DISTINCT * FROM boleto_alteracoes WHERE nossonumcnab IS NOT NULL)
    WINDOW slip AS (PARTITION BY nossonumcnab ORDER BY seq)
)
SELECT *, valido_ate IS NULL AS atual
FROM (
    SELECT DISTINCT b.*, 0 AS versao, NULL::TIMESTAMP AS valido_de, c.valido_de AS valido_ate
    FROM boleto b
    LEFT JOIN changes c ON c.nossonumcnab = b.nossonumcnab AND c.versao = 1
    WHERE b.nossonumcnab IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (operacao) FROM changes WHERE operacao <> 'D'
)
