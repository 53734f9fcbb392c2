"""Models trained on statement and ledger data."""
