WITH totals AS ${portfolio_totals},
amounts AS (
    SELECT 5 AS ordem, 'Valor Total em Aberto' AS metrica, valor_total_em_aberto AS x FROM totals
    UNION ALL SELECT 6, 'Valor Total Pago', valor_total_pago FROM totals
    UNION ALL SELECT 7, 'Total Juros Recebidos', total_juros_recebidos FROM totals
)
SELECT 1 AS ordem, 'Total de Condomínios' AS metrica, total_condominios::VARCHAR AS valor FROM totals
UNION ALL SELECT 2, 'Total de Unidades', total_unidades::VARCHAR FROM totals
UNION ALL SELECT 3, 'Unidades Inadimplentes', unidades_inadimplentes::VARCHAR FROM totals
UNION ALL
SELECT 4, 'Taxa de Inadimplência',
       format('{:.2f}%', (unidades_inadimplentes / nullif(total_unidades, 0)) * 100)
FROM totals
UNION ALL
SELECT ordem, metrica, format('R$ {:,.2f}', if(abs(x) % 0.02 = 0.005, trunc(x, 2), round(x, 2)))
FROM amounts
