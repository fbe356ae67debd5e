WITH RECURSIVE lines AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY idcond, numloja) AS unit
    FROM contas
    WHERE idcond IS NOT NULL AND numloja IS NOT NULL
), units AS (
    SELECT DISTINCT unit, idcond, numloja FROM lines
), links AS (
    SELECT DISTINCT x.unit AS a, y.unit AS b FROM lines x JOIN lines y USING (nossonumcnab)
), reach(unit, other) AS (
    SELECT unit, unit FROM units
    UNION
    SELECT reach.unit, links.b FROM reach JOIN links ON links.a = reach.other
), members AS (
    SELECT unit, min(other) AS head, count(*) AS unidades FROM reach GROUP BY unit
), debts AS (
    SELECT head, sum(valor) AS valor
    FROM (SELECT DISTINCT head, boleto.*
          FROM boleto JOIN lines USING (nossonumcnab) JOIN members USING (unit)
          WHERE situacao = 10 AND datapagamento IS NULL)
    GROUP BY head
)
SELECT u.idcond, u.numloja, h.idcond AS grupo_idcond, h.numloja AS grupo_numloja, unidades,
       coalesce(valor, 0) AS valor_grupo
FROM units u
JOIN members USING (unit)
JOIN units h ON h.unit = head
LEFT JOIN debts USING (head)
