WITH consolidated AS (
    SELECT condominio AS entrada, sum(valor) AS joined FROM ${listed_slips} WHERE aberto GROUP BY 1
), detailed AS (
    SELECT entrada,
           sum(valor) FILTER (condominio = entrada) AS own,
           sum(valor) FILTER (condominio <> entrada) AS other,
           sum(valor) AS whole
    FROM ${entry_slips}
    WHERE aberto
    GROUP BY entrada
)
SELECT entrada,
       coalesce(joined, 0) AS aberto_consolidado,
       coalesce(joined - own, 0) AS repeticoes,
       coalesce(other, 0) AS outros_condominios,
       coalesce(whole, 0) AS aberto_detalhado
FROM ${entries}
LEFT JOIN consolidated USING (entrada)
LEFT JOIN detailed USING (entrada)
