SELECT * FROM ${condominium_totals}
