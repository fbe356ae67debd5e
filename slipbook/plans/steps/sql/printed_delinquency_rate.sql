SELECT unidades_inadimplentes, total_unidades,
       format('{:.2f}%', (unidades_inadimplentes / nullif(total_unidades, 0)) * 100) AS taxa
FROM ${portfolio_totals}
