SELECT entrada, unidade, total_boletos, valor_em_aberto FROM ${report_unit_summary}
