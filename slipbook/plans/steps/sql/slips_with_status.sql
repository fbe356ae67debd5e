SELECT * EXCLUDE (difvalor, tipodif) FROM ${classify_all_slips}
