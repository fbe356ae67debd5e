-- Reportable slips with their labels, once for every way in which they join to a unit.
SELECT *, situacao = 10 AND datapagamento IS NULL AS aberto, datapagamento IS NOT NULL AS pago
FROM ${classify_all_slips}
JOIN ${named_lines} USING (nossonumcnab)
WHERE situacao NOT IN (20, 30)
