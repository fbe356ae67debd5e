SELECT * EXCLUDE (posicao) FROM ${report_slip_detail} ORDER BY entrada, posicao, nossonumcnab
