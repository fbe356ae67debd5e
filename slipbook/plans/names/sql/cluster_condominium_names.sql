WITH RECURSIVE texts AS (
    SELECT DISTINCT resumo,
           translate(trim(lower(strip_accents(resumo)), ' '), letters, stand_ins) AS folded
    FROM condominios, ${one_byte_letters}
    WHERE resumo IS NOT NULL
), links AS (
    SELECT x.resumo AS a, y.resumo AS b
    FROM texts x
    JOIN texts y ON levenshtein(x.folded, y.folded) <= 1
), reach(resumo, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT resumo, b FROM reach JOIN links ON a = other
)
SELECT reach.resumo,
       min(other) AS grupo,
       count(DISTINCT other) AS nomes,
       count(DISTINCT idcond) AS condominios
FROM reach
JOIN condominios c ON c.resumo = other
GROUP BY reach.resumo
