WITH tallies AS ${export_entry_workbooks}
SELECT entrada, 'slip_detail' AS relatorio, registros AS linhas FROM tallies
UNION ALL SELECT entrada, 'unit_summary', unidades FROM tallies
UNION ALL SELECT NULL, 'condominium_summary', count(*) FROM ${report_condominium_summary}
UNION ALL SELECT NULL, 'delinquent_units', count(*) FROM ${report_delinquent_units}
