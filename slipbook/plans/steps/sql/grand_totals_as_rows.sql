SELECT ordem, metrica, valor FROM ${report_portfolio_kpis}
