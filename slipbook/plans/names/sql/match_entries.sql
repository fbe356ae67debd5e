SELECT entrada, idcond, resumo,
       if(resumo IS NULL, 'nenhum', if(resumo = entrada, 'exato', 'contido')) AS tipo,
       (SELECT count(*) FROM ${entries} e WHERE contains(c.resumo, e.entrada)) AS entradas_do_nome
FROM ${entries}
LEFT JOIN (SELECT DISTINCT * FROM condominios) c ON contains(resumo, entrada)
