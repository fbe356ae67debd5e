SELECT entrada, aba FROM ${export_detail_workbooks}
