SELECT entrada, if(strlen(name) <= 255, name, NULL) AS arquivo,
       coalesce(sum(total_boletos), 0)::BIGINT AS registros,
       count(unidade) AS unidades,
       count(*) FILTER (status_unidade = 'Adimplente') AS adimplentes,
       count(*) FILTER (status_unidade = 'Inadimplente') AS inadimplentes
FROM (SELECT entrada, 'relatorio_' || slug || '_20260302_060000.xlsx' AS name FROM ${entry_slugs})
LEFT JOIN ${report_unit_summary} USING (entrada)
GROUP BY entrada, name
