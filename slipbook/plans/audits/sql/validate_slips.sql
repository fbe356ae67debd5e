WITH conflicts AS (
    SELECT nossonumcnab FROM (SELECT DISTINCT * FROM boleto) GROUP BY 1 HAVING count(*) > 1
)
SELECT *, concat_ws(',',
    CASE WHEN nossonumcnab IS NULL THEN 'sem_numero' END,
    CASE WHEN nossonumcnab IN (SELECT * FROM conflicts) THEN 'numero_em_conflito' END,
    CASE WHEN situacao IS NULL THEN 'sem_situacao' END,
    CASE WHEN regexp_full_match(mesreferencia, '[0-9]{4}-(0[1-9]|1[0-2])') IS NOT TRUE
         THEN 'mes_invalido' END,
    CASE WHEN datavencimento IS NULL THEN 'sem_vencimento' END,
    CASE WHEN year(least(datavencimento, datapagamento)) < 2000
           OR year(greatest(datavencimento, datapagamento)) > 2099 THEN 'data_implausivel' END,
    CASE WHEN (valor > 0) IS NOT TRUE THEN 'valor_invalido' END,
    CASE WHEN (datapagamento IS NULL) <> (valorpagamento IS NULL) THEN 'pagamento_incompleto' END
) AS motivos
FROM boleto
WHERE motivos <> ''
