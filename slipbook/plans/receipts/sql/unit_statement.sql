WITH slips AS (
    SELECT * FROM ${ledger}
    WHERE datavencimento IS NOT NULL AND valor IS NOT NULL
      AND (aberto OR (datapagamento IS NOT NULL AND valorpagamento IS NOT NULL))
), postings AS (
    SELECT idcond, numloja, datavencimento AS dia, valor AS cobrado, 0 AS juros, 0 AS pago FROM slips
    UNION ALL
    SELECT idcond, numloja, datapagamento, 0, greatest(valorpagamento - valor, 0), valorpagamento
    FROM slips
    WHERE NOT aberto
)
SELECT *, sum(cobrado + juros - pago) OVER (PARTITION BY idcond, numloja ORDER BY dia) AS saldo
FROM (
    SELECT idcond, numloja, dia, sum(cobrado) AS cobrado, sum(juros) AS juros, sum(pago) AS pago
    FROM postings
    GROUP BY 1, 2, 3
)
