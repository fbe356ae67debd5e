SELECT * EXCLUDE (difvalor, status) FROM ${classify_all_slips}
