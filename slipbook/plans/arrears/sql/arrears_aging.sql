SELECT idcond,
       CASE WHEN dias IS NULL THEN 'sem_data'
            WHEN dias > 360 THEN 'acima_360'
            WHEN dias > 180 THEN '181_360'
            WHEN dias > 90 THEN '91_180'
            WHEN dias > 60 THEN '61_90'
            WHEN dias > 30 THEN '31_60'
            WHEN dias > 0 THEN '1_30'
            ELSE 'a_vencer'
       END AS faixa,
       count(*) AS boletos,
       count(DISTINCT numloja) AS unidades,
       coalesce(sum(valor), 0) AS valor
FROM (SELECT *, DATE '2026-03-02' - datavencimento AS dias FROM ${ledger} WHERE aberto)
GROUP BY 1, 2
