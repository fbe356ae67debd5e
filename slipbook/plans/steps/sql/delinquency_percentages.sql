SELECT condominio, unidades_inadimplentes, total_unidades, perc_inadimplencia
FROM ${report_condominium_summary}
