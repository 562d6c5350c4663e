"""Read-only reports on the ledger, launch history and feeds."""
