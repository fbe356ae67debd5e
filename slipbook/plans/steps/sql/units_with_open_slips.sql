SELECT * EXCLUDE (posicao) FROM ${report_delinquent_units}
