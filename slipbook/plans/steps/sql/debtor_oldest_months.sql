SELECT condominio, unidade, mes_mais_antigo FROM ${report_delinquent_units}
