SELECT * EXCLUDE (posicao) FROM ${report_unit_summary} ORDER BY entrada, posicao
