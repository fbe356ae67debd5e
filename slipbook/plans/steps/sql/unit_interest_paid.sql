SELECT entrada, unidade, total_juros_pagos FROM ${report_unit_summary}
