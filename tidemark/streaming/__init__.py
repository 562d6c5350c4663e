"""Structured Streaming extraction queries that can be stopped and restarted at any time.

Each class provides a `writer` for a streaming DataFrame, which can be started with any trigger, and
can read back its own output. Checkpoints and output are stored under the same `root`.
"""
