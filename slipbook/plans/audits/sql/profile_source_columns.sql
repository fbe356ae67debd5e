WITH cells AS (
    SELECT 'boleto' AS tabela, * FROM (SELECT COLUMNS(*)::VARCHAR FROM boleto)
        UNPIVOT INCLUDE NULLS (cell FOR coluna IN (COLUMNS(*)))
    UNION ALL
    SELECT 'contas', * FROM (SELECT COLUMNS(*)::VARCHAR FROM contas)
        UNPIVOT INCLUDE NULLS (cell FOR coluna IN (COLUMNS(*)))
    UNION ALL
    SELECT 'condominios', * FROM (SELECT COLUMNS(*)::VARCHAR FROM condominios)
        UNPIVOT INCLUDE NULLS (cell FOR coluna IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lojas', * FROM (SELECT COLUMNS(*)::VARCHAR FROM lojas)
        UNPIVOT INCLUDE NULLS (cell FOR coluna IN (COLUMNS(*)))
    UNION ALL
    SELECT 'controle', * FROM (SELECT COLUMNS(*)::VARCHAR FROM controle)
        UNPIVOT INCLUDE NULLS (cell FOR coluna IN (COLUMNS(*)))
)
SELECT tabela, coluna,
       sum(n)::BIGINT AS linhas,
       coalesce(max(n) FILTER (cell IS NULL), 0) AS nulos,
       count(cell) AS distintos,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS maior_frequencia
FROM (SELECT tabela, coluna, cell, count(*) AS n FROM cells GROUP BY 1, 2, 3)
GROUP BY tabela, coluna
