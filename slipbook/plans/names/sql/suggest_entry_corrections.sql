WITH alphabet AS ${one_byte_letters},
probes AS (
    SELECT entrada, translate(lower(trim(entrada, ' ')), letters, stand_ins) AS probe
    FROM ${entries}, alphabet
    WHERE NOT EXISTS (SELECT 1 FROM condominios WHERE resumo = entrada)
), texts AS (
    SELECT DISTINCT resumo, translate(lower(trim(resumo, ' ')), letters, stand_ins) AS folded
    FROM condominios, alphabet
)
SELECT entrada,
       first(resumo ORDER BY levenshtein(probe, folded), resumo) AS sugestao,
       min(levenshtein(probe, folded))::INT AS distancia,
       count(resumo) AS candidatos
FROM probes
LEFT JOIN texts ON levenshtein(probe, folded) <= 2
GROUP BY entrada
