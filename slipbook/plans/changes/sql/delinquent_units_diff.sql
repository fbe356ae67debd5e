SELECT *,
       CASE WHEN boletos_antes = 0 THEN 'novo'
            WHEN boletos_depois = 0 THEN 'quitado'
            WHEN valor_depois = valor_antes THEN 'igual'
            ELSE if(valor_depois > valor_antes, 'aumentou', 'diminuiu')
       END AS mudanca
FROM (
    SELECT condominio, unidade,
           count(*) FILTER (antes) AS boletos_antes,
           count(*) FILTER (NOT antes) AS boletos_depois,
           coalesce(sum(valor) FILTER (antes), 0) AS valor_antes,
           coalesce(sum(valor) FILTER (NOT antes), 0) AS valor_depois
    FROM (SELECT *, true AS antes FROM boleto
          UNION ALL BY NAME
          SELECT *, false AS antes FROM ${merge_slip_changes})
    JOIN ${named_lines} USING (nossonumcnab)
    WHERE situacao = 10 AND datapagamento IS NULL AND condominio IN ${entries}
    GROUP BY condominio, unidade
)
