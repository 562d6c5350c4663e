"""Storage for state that persists between runs: shared file system directories, the ledger and tables."""
