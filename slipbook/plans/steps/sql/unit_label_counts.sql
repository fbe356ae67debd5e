SELECT entrada, unidade, meses_em_aberto, meses_pagos, pagos_em_dia, pagos_com_juros
FROM ${report_unit_summary}
