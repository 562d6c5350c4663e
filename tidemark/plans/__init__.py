"""Execution modes for a job: single launch, full backlog, scheduled, or with a lookback window."""
