SELECT ordem, aba, 'consolidado_geral_20260302_060000.xlsx' AS arquivo, registros, valor_em_aberto
FROM (
    SELECT 1 AS ordem, 'Resumo Geral' AS aba, 7 AS registros, NULL AS valor_em_aberto
    UNION ALL
    SELECT 2, 'Por Condomínio', count(*), coalesce(sum(valor_total_em_aberto), 0)
    FROM ${condominium_totals}
    UNION ALL
    SELECT 3, 'Inadimplentes', count(*), coalesce(sum(valor_em_aberto), 0)
    FROM ${report_delinquent_units}
)
