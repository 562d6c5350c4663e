"""Maintain a mirror of a mutable table, and detect and repair drift from its source."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from tidemark.functions.columns import column
from tidemark.functions.positions import Order, Position
from tidemark.operators.chunking import UNLIMITED, high_water
from tidemark.operators.joins import lookup_join
from tidemark.plans.delivery import Delivery
from tidemark.plans.job import Job, LaunchReport
from tidemark.sinks.tables import ChangeLogSink, UpsertSink
from tidemark.storage.batches import BatchStore
from tidemark.storage.ledger import Ledger
from tidemark.storage.locations import Draft, Location
from tidemark.storage.scratch import store

_BOOTSTRAP_RUN_SEQ = 0


@dataclass(frozen=True)
class RepairReport:
    """The commit and changed row counts of a repair. `run_seq` is None if there was no drift."""

    run_seq: int | None
    removed: int
    inserted: int
    updated: int


def bootstrap_mirror(
    job_id: str,
    source: Callable[[], DataFrame],
    snapshot_df: DataFrame,
    key: Sequence[str],
    cursor: str,
    root: Location,
    ledger: Ledger,
) -> Job:
    """Write `snapshot_df` under `root` and return a job that syncs it from its high watermark."""
    sink, order = UpsertSink(root, key), Order(cursor)
    with BatchStore(root).writing(_BOOTSTRAP_RUN_SEQ) as draft:
        sink.write(snapshot_df, draft, _BOOTSTRAP_RUN_SEQ)
    job = Job(
        job_id,
        lambda: source().select(*snapshot_df.columns),
        order,
        UNLIMITED,
        sink,
        ledger,
        on_invalid="skip",
    )
    watermark = high_water(snapshot_df, order)
    if watermark is not None:
        job.move_to(watermark)
    return job


def with_sync_action(job: Job, report: LaunchReport | RepairReport) -> DataFrame:
    """Return the mirror with each row's `sync_action` for `report`: 'inserted', 'updated' or 'kept'."""
    action = (
        when(col("added_in") == lit(report.run_seq), "inserted")
        .when(col("changed_in") == lit(report.run_seq), "updated")
        .otherwise("kept")
    )
    return (
        job.delivered().withColumn("sync_action", action).drop("added_in", "changed_in")
    )


def detect_drift(
    source_df: DataFrame, mirror_df: DataFrame, key: Sequence[str], cursor: str
) -> DataFrame:
    """Return the differences between source and mirror that a cursor-based sync cannot repair.

    `drift` is 'deleted' for keys only in the mirror, 'missed' for keys only in the source, and
    'stale' for rows that differ. Keys with a pending change are excluded.
    """
    diff_df = _compare_with_source(
        source_df, mirror_df, key, Order(cursor), high_water(mirror_df, Order(cursor))
    )
    cursor_cols = [
        col(side)[cursor].alias(f"{side}_{cursor}") for side in ("source", "mirror")
    ]
    return diff_df.select(*key, "drift", *cursor_cols).where(col("drift").isNotNull())


def repair_drift(job: Job) -> RepairReport:
    """Repair drift in the job's mirror (see `detect_drift`), leaving pending changes to the next sync.

    The repaired table is a separate commit at the job's current position, so readers see the old
    mirror until the repair is complete.
    """
    last_commit = job.ledger.last(job.job_id)
    key = job.sink.key
    source_df = job.typed_source()
    position = (
        last_commit.position if last_commit else job.order.beginning(source_df.schema)
    )
    mirror_df = job.delivered()
    diff_df = _compare_with_source(source_df, mirror_df, key, job.order, position)
    count_exprs = {
        kind: count_if(col("drift") == kind) for kind in ("deleted", "missed", "stale")
    }
    stored_diff = store(diff_df, **count_exprs)
    drift_counts = [stored_diff.measures[kind] for kind in count_exprs]
    if not any(drift_counts):
        return RepairReport(None, *drift_counts)

    delivery = Delivery(job.job_id, job.ledger, job.sink, last_commit, position)
    has_drift = col("drift").isNotNull()
    run_seq_col = lit(delivery.run_seq).cast("long")
    row = when(has_drift, col("source")).otherwise(col("mirror"))
    audit_cols = coalesce("added_in", run_seq_col).alias("added_in"), when(
        has_drift, run_seq_col
    ).otherwise(col("changed_in")).alias("changed_in")
    repaired_df = stored_diff.rows.select(*key, row.alias("row"), *audit_cols).where(
        col("row").isNotNull()
    )
    with Draft(job.sink.root) as draft:
        job.sink.table.replace(
            repaired_df.select(*key, "row.*", "added_in", "changed_in").select(
                *mirror_df.columns
            ),
            draft,
        )
        delivery.commit(draft, sum(drift_counts))
    return RepairReport(delivery.run_seq, *drift_counts)


def committed_changes(changes_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Return the changes (`txn_id`, `operation`) of committed transactions, with `ended_at` and `is_delete`."""
    committed_df = transactions_df.where(col("outcome") == "committed").select(
        "txn_id", "ended_at"
    )
    change_log_df = lookup_join(changes_df, committed_df, ["txn_id"])
    return change_log_df.withColumn("is_delete", col("operation") == "delete").drop(
        "operation"
    )


def bootstrap_cdc_mirror(
    job_id: str,
    change_log: Callable[[], DataFrame],
    snapshot_df: DataFrame,
    key: Sequence[str],
    chunk_size: int,
    root: Location,
    ledger: Ledger,
) -> Job:
    """Write `snapshot_df` under `root` and return a job that applies `change_log` to it.

    `change_log` returns the output of `committed_changes`. The cursor follows commit order, so an open
    transaction cannot later appear behind the offset. All changes in a transaction share a position,
    so a transaction is never split across chunks.
    """
    order = Order("ended_at", ("txn_id",))
    sink = ChangeLogSink(root, key, [*order.columns, "change_id"])
    df = (
        change_log()
        .limit(0)
        .unionByName(
            snapshot_df.withColumn("is_delete", lit(False)), allowMissingColumns=True
        )
    )
    with BatchStore(root).writing(_BOOTSTRAP_RUN_SEQ) as draft:
        sink.write(df, draft, _BOOTSTRAP_RUN_SEQ)
    return Job(job_id, change_log, order, chunk_size, sink, ledger, on_invalid="skip")


def _compare_with_source(
    source_df: DataFrame,
    mirror_df: DataFrame,
    key: Sequence[str],
    order: Order,
    watermark: Position | None,
) -> DataFrame:
    """Return each key's `source` and `mirror` values, its `drift` type and the mirror-only columns."""
    shared_cols = [
        name
        for name in mirror_df.columns
        if name in source_df.columns and name not in key
    ]
    mirror_only_cols = [
        column(name) for name in mirror_df.columns if name not in source_df.columns
    ]
    values = struct(*map(column, shared_cols))
    is_pending = coalesce(order.is_after(source_df.schema, watermark), lit(False))
    joined_df = source_df.select(
        *key, values.alias("source"), is_pending.alias("is_pending")
    ).join(
        mirror_df.select(*key, values.alias("mirror"), *mirror_only_cols),
        list(key),
        "full",
    )
    drift_type = (
        when(col("source").isNull(), "deleted")
        .when(col("is_pending"), None)
        .when(col("mirror").isNull(), "missed")
        .when(col("source") != col("mirror"), "stale")
    )
    return joined_df.withColumn("drift", drift_type)
