SELECT semana, idcond,
       count(*) AS boletos,
       count(DISTINCT numloja) AS unidades,
       coalesce(sum(valor), 0) AS valor,
       min(datavencimento) AS vencimento_mais_antigo
FROM (SELECT day::DATE AS semana
      FROM generate_series(DATE '2024-01-01', DATE '2026-03-02', INTERVAL 7 DAY) days(day))
JOIN ${ledger} ON datavencimento < semana AND (aberto OR datapagamento >= semana)
GROUP BY semana, idcond
