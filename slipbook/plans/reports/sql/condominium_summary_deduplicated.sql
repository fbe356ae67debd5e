SELECT condominio,
       count(DISTINCT unidade) AS total_unidades,
       count(DISTINCT unidade) FILTER (aberto) AS unidades_inadimplentes,
       count(*) FILTER (pago) AS boletos_pagos,
       count(*) FILTER (aberto) AS boletos_em_aberto,
       coalesce(sum(valorpagamento) FILTER (pago), 0) AS valor_total_pago,
       coalesce(sum(valor) FILTER (aberto), 0) AS valor_total_em_aberto,
       coalesce(sum(greatest(valorpagamento - valor, 0)) FILTER (pago), 0) AS total_juros_recebidos
FROM (SELECT DISTINCT * EXCLUDE (idcond) FROM ${listed_slips})
GROUP BY condominio
