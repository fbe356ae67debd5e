SELECT * FROM ${portfolio_totals}
