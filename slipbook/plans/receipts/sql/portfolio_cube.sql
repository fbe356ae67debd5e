SELECT grouping(idcond, ano, status)::INT AS nivel, idcond, ano, status,
       count(*) AS boletos,
       count(DISTINCT (idcond, numloja)) AS unidades,
       coalesce(sum(valor), 0) AS valor,
       coalesce(sum(valorpagamento), 0) AS valorpagamento
FROM (
    SELECT *, year(datavencimento)::INT AS ano,
           if(datapagamento IS NOT NULL AND valorpagamento IS NOT NULL,
              'Baixado', if(situacao = 10, 'Em Aberto', 'Outro')) AS status
    FROM ${ledger}
)
GROUP BY CUBE (idcond, ano, status)
HAVING count(*) > 0
