SELECT * EXCLUDE (tipodif, status) FROM ${classify_all_slips}
