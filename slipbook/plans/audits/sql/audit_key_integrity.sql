WITH partners(origem, destino, nula, n) AS (
    SELECT 'boleto', 'contas', nossonumcnab IS NULL,
           (SELECT count(*) FROM contas d WHERE d.nossonumcnab = o.nossonumcnab)
    FROM boleto o
    UNION ALL
    SELECT 'contas', 'boleto', nossonumcnab IS NULL,
           (SELECT count(*) FROM boleto d WHERE d.nossonumcnab = o.nossonumcnab)
    FROM contas o
    UNION ALL
    SELECT 'contas', 'condominios', idcond IS NULL,
           (SELECT count(*) FROM condominios d WHERE d.idcond = o.idcond)
    FROM contas o
    UNION ALL
    SELECT 'lojas', 'condominios', idcond IS NULL,
           (SELECT count(*) FROM condominios d WHERE d.idcond = o.idcond)
    FROM lojas o
    UNION ALL
    SELECT 'contas', 'lojas', idcond IS NULL OR numloja IS NULL,
           (SELECT count(*) FROM lojas d WHERE d.idcond = o.idcond AND d.numloja = o.numloja)
    FROM contas o
    UNION ALL
    SELECT 'lojas', 'contas', idcond IS NULL OR numloja IS NULL,
           (SELECT count(*) FROM contas d WHERE d.idcond = o.idcond AND d.numloja = o.numloja)
    FROM lojas o
)
SELECT origem, destino,
       count(*) AS linhas,
       count(*) FILTER (nula) AS chave_nula,
       count(*) FILTER (NOT nula AND n = 0) AS sem_par,
       count(*) FILTER (n = 1) AS um_par,
       count(*) FILTER (n > 1) AS varios_pares,
       sum(n)::BIGINT AS linhas_juncao
FROM partners
GROUP BY origem, destino
