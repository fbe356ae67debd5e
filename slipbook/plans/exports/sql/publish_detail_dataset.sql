SELECT entrada, status,
       count(*) AS registros,
       count(DISTINCT unidade) AS unidades,
       coalesce(sum(valor), 0) AS valor,
       coalesce(sum(valorpagamento), 0) AS valorpagamento
FROM ${entry_slips}
GROUP BY entrada, status
