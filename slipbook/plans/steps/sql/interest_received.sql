SELECT condominio, total_juros_recebidos FROM ${report_condominium_summary}
