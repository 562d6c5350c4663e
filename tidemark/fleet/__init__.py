"""Bulk operations across all jobs, implemented as joins over four tables instead of a per-job loop.

- `jobs`: `job_id` (unique), `feed_id`, `chunk_size` and the other job settings.
- `commits`: ledger rows, as returned by `Ledger.commits`.
- `records`: rows from all feeds, with `feed_id` and a non-null integer cursor `ts`.
- `outputs`: rows in the output folders, with `output_path` and `ts`.
"""
