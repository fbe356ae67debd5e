"""Collection totals, payment punctuality and per-unit account statements."""
