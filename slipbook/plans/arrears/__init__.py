"""Arrears analysis: outstanding balances, aging and delinquency trends."""
