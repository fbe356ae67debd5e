-- The unit summary after the changes that had been made by 2026-03-30.
WITH boleto_alteracoes AS (
    FROM main.boleto_alteracoes WHERE alterado_em <= TIMESTAMP '2026-03-30 06:00:00'
),
merged AS ${merge_slip_changes},
boleto AS (SELECT * EXCLUDE (seq) FROM merged)
SELECT * EXCLUDE (posicao) FROM ${report_unit_summary}
