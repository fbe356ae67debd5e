SELECT condominio, valor_total_pago, valor_total_em_aberto FROM ${report_condominium_summary}
