SELECT entrada, adimplentes, inadimplentes FROM ${export_entry_workbooks}
