SELECT * EXCLUDE (posicao) FROM ${report_delinquent_units} ORDER BY condominio, posicao, unidade
