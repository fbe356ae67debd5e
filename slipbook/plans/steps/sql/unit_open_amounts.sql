SELECT entrada, unidade, valor_em_aberto FROM ${report_unit_summary}
