SELECT condominio, numloja AS unidade, * EXCLUDE (idcond, numloja, condominio) FROM ${slips_with_units}
