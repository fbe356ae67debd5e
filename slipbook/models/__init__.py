"""Models trained on the ledger."""
