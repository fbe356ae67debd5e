SELECT entrada, unidade, meses_em_aberto, status_unidade FROM ${report_unit_summary}
