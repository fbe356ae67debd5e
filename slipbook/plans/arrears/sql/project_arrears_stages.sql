WITH RECURSIVE stages AS ${unit_stages},
grid AS (
    SELECT idcond, unnest(range(5))::INT AS de FROM (SELECT DISTINCT idcond FROM stages)
), moves AS (
    SELECT idcond, de, para, count(*) AS n FROM stages WHERE para IS NOT NULL GROUP BY 1, 2, 3
), chances AS (
    SELECT idcond, de, para,
           coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY idcond, de), (de = para)::DOUBLE) AS p
    FROM (SELECT *, unnest(range(5))::INT AS para FROM grid)
    LEFT JOIN moves USING (idcond, de, para)
), projection(idcond, passo, estagio, unidades) AS (
    SELECT idcond, 0, de, count(*)::DOUBLE FROM stages WHERE para IS NULL GROUP BY idcond, de
    UNION ALL
    SELECT c.idcond, passo + 1, para, sum(unidades * p)
    FROM projection
    JOIN chances c ON c.idcond = projection.idcond AND de = estagio
    WHERE passo < 12
    GROUP BY 1, 2, 3
)
SELECT * FROM projection WHERE passo > 0
