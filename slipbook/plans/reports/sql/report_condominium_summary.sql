SELECT *,
       round_even(((unidades_inadimplentes / total_unidades) * 100) * 100, 0) / 100
           AS perc_inadimplencia,
       rank() OVER (ORDER BY valor_total_em_aberto DESC) AS posicao
FROM ${condominium_totals}
