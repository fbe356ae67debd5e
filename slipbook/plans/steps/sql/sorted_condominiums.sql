SELECT * EXCLUDE (posicao) FROM ${report_condominium_summary} ORDER BY posicao, condominio
