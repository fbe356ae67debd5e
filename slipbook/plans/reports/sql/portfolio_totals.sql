-- The condominium totals added up.
SELECT count(*) AS total_condominios,
       coalesce(sum(total_unidades), 0)::BIGINT AS total_unidades,
       coalesce(sum(unidades_inadimplentes), 0)::BIGINT AS unidades_inadimplentes,
       coalesce(sum(valor_total_em_aberto), 0) AS valor_total_em_aberto,
       coalesce(sum(valor_total_pago), 0) AS valor_total_pago,
       coalesce(sum(total_juros_recebidos), 0) AS total_juros_recebidos
FROM ${condominium_totals}
