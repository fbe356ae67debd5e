SELECT condominio, unidades_inadimplentes FROM ${report_condominium_summary}
