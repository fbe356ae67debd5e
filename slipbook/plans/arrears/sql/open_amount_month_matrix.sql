SELECT idcond, numloja, year(datavencimento)::INT AS ano,
       sum(coalesce(valor, 0)) FILTER (month(datavencimento) = 1) AS m01,
       sum(coalesce(valor, 0)) FILTER (month(datavencimento) = 2) AS m02,
       sum(coalesce(valor, 0)) FILTER (month(datavencimento) = 3) AS m03,
       sum(coalesce(valor, 0)) FILTER (month(datavencimento) = 4) AS m04,
       sum(coalesce(valor, 0)) FILTER (month(datavencimento) = 5) AS m05,
       sum(coalesce(valor, 0)) FILTER (month(datavencimento) = 6) AS m06,
       sum(coalesce(valor, 0)) FILTER (month(datavencimento) = 7) AS m07,
       sum(coalesce(valor, 0)) FILTER (month(datavencimento) = 8) AS m08,
       sum(coalesce(valor, 0)) FILTER (month(datavencimento) = 9) AS m09,
       sum(coalesce(valor, 0)) FILTER (month(datavencimento) = 10) AS m10,
       sum(coalesce(valor, 0)) FILTER (month(datavencimento) = 11) AS m11,
       sum(coalesce(valor, 0)) FILTER (month(datavencimento) = 12) AS m12,
       sum(coalesce(valor, 0)) AS total
FROM ${ledger}
WHERE aberto AND datavencimento IS NOT NULL
GROUP BY 1, 2, 3
