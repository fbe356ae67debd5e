SELECT *, rank() OVER (PARTITION BY condominio ORDER BY valor_em_aberto DESC) AS posicao
FROM (
    SELECT condominio, unidade,
           count(*) AS meses_em_aberto,
           coalesce(sum(valor), 0) AS valor_em_aberto,
           min(mesreferencia) AS mes_mais_antigo
    FROM ${listed_slips}
    WHERE aberto
    GROUP BY condominio, unidade
)
