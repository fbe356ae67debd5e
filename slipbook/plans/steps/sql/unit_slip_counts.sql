SELECT entrada, unidade, total_boletos FROM ${report_unit_summary}
