"""Detect anomalies in the commit ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tidemark.operators.ordering import OrderedGroups, adjacent_value
from tidemark.storage.ledger import COMMIT_ORDER
from tidemark.storage.scratch import materialize


def audit_commits(commits: DataFrame) -> DataFrame:
    """Flag anomalies by comparing each distinct commit with the job's adjacent commits.

    - `is_rewind`: the offset decreased.
    - `has_rival`: another commit has the same sequence number.
    - `after_gap`: a sequence number was skipped.
    - `clock_back`: the timestamp is earlier than the previous commit's.
    """
    deduplicated = materialize(commits.select("job_id", *COMMIT_ORDER).distinct())
    run_seq = col("run_seq")
    groups = OrderedGroups.of(
        deduplicated.rows, ["job_id"], COMMIT_ORDER, at_most=deduplicated.count
    )
    with_adjacent = groups.with_running(
        before=adjacent_value(struct(*COMMIT_ORDER)),
        next_seq=adjacent_value(run_seq, after=True),
    )
    flags = {
        "is_rewind": col("offset_value") < col("before.offset_value"),
        "has_rival": (run_seq == col("before.run_seq")) | (run_seq == col("next_seq")),
        "after_gap": run_seq - 1 > coalesce("before.run_seq", lit(0)),
        "clock_back": col("committed_at") < col("before.committed_at"),
    }
    return with_adjacent.rows.select(
        "job_id",
        *COMMIT_ORDER,
        col("before.offset_value").alias("previous_offset"),
        *(coalesce(flag, lit(False)).alias(name) for name, flag in flags.items()),
    )
