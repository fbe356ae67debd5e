SELECT condominio, unidade, meses_em_aberto, valor_em_aberto FROM ${report_delinquent_units}
