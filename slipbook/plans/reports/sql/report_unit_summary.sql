SELECT entrada, unidade,
       count(*) AS total_boletos,
       count(*) FILTER (aberto) AS meses_em_aberto,
       count(*) FILTER (pago) AS meses_pagos,
       count(*) FILTER (pago AND (valor IS NULL OR valorpagamento = valor)) AS pagos_em_dia,
       count(*) FILTER (pago AND valorpagamento > valor) AS pagos_com_juros,
       coalesce(sum(difvalor) FILTER (difvalor > 0), 0) AS total_juros_pagos,
       coalesce(sum(valor) FILTER (aberto), 0) AS valor_em_aberto,
       if(bool_or(aberto), 'Inadimplente', 'Adimplente') AS status_unidade,
       row_number() OVER (PARTITION BY entrada ORDER BY unidade) AS posicao
FROM ${entry_slips}
GROUP BY entrada, unidade
