WITH months AS (
    SELECT idcond, numloja, date_trunc('month', datavencimento)::DATE AS mes, sum(valor) AS valor
    FROM ${ledger}
    WHERE aberto AND datavencimento IS NOT NULL
    GROUP BY 1, 2, 3
), starts AS (
    SELECT *, lag(mes) OVER (PARTITION BY idcond, numloja ORDER BY mes)
                  IS DISTINCT FROM (mes - INTERVAL 1 MONTH)::DATE AS starts_run
    FROM months
), runs AS (
    SELECT idcond, numloja, count(*) AS meses, min(mes) AS inicio, max(mes) AS fim,
           coalesce(sum(valor), 0) AS valor
    FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY idcond, numloja ORDER BY mes) AS run
          FROM starts)
    GROUP BY idcond, numloja, run
)
SELECT idcond, numloja,
       (sum(meses) OVER unit)::BIGINT AS meses_em_aberto,
       count(*) OVER unit AS sequencias,
       meses, inicio, fim, valor
FROM runs
WINDOW unit AS (PARTITION BY idcond, numloja)
QUALIFY row_number() OVER (PARTITION BY idcond, numloja ORDER BY meses DESC, inicio DESC) = 1
