SELECT condominio, total_unidades FROM ${report_condominium_summary}
