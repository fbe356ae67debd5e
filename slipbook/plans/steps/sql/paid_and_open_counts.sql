SELECT condominio, boletos_pagos, boletos_em_aberto FROM ${report_condominium_summary}
