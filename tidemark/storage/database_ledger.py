"""A database-backed ledger for storage that does not support atomic renames.

A single commit is stored as one small row. Spark writes a batch of commits to a uniquely named directory,
which is then committed by one row that references it, so fleet commits never pass through the driver.
Every write first increments a logical clock, whose row lock serializes writers. No data records are stored.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    max_by,
    struct,
    to_json,
)

from tidemark.errors import SettingsError, StaleOffsetError
from tidemark.functions.columns import create_local_df
from tidemark.functions.positions import Position
from tidemark.storage.ledger import (
    COMMIT_ORDER,
    SCHEMA,
    Commit,
    Ledger,
    Snapshot,
    commit_from_record,
    build_commit_record,
    to_ledger_schema,
)
from tidemark.storage.locations import Location

_TABLES = {
    "tidemark_clock": "id INT PRIMARY KEY, tick BIGINT NOT NULL",
    "tidemark_commits": "job_id VARCHAR(255) NOT NULL, run_seq BIGINT NOT NULL, line TEXT NOT NULL, "
    "tick BIGINT NOT NULL, PRIMARY KEY (job_id, run_seq), UNIQUE (tick, job_id, run_seq)",
    "tidemark_batches": "batch BIGINT PRIMARY KEY, folder VARCHAR(255) NOT NULL",
    "tidemark_snapshots": "snapshot_no BIGINT PRIMARY KEY, note TEXT NOT NULL",
}


class DatabaseLedger(Ledger):
    """A ledger backed by a DB-API `connection` with autocommit disabled, e.g. from `sqlite3.connect`.

    `mark` is the database driver's parameter placeholder. Batches and snapshots are written under `root`,
    which may be on an object store. Without `root`, only single commits are supported.
    """

    renames = False

    def __init__(
        self,
        spark: SparkSession,
        connection,
        mark: str = "?",
        root: Location | None = None,
        tail: int = 16,
    ):
        super().__init__(root, tail)
        self._spark = spark
        self._connection = connection
        self._mark = mark
        self._is_writing = False
        for name, columns in _TABLES.items():
            self._run(f"CREATE TABLE IF NOT EXISTS {name} ({columns})")
        with suppress(StaleOffsetError), self._writing():
            self._run("INSERT INTO tidemark_clock VALUES (0, 0)")

    @property
    def spark(self) -> SparkSession:
        return self._spark

    def adopt(self, source_ledger: Ledger, job_id: str | None = None) -> None:
        """Import commits for one job or all jobs from another ledger, keeping full positions and output paths.

        Stop all launches first. When importing one job, the latest commit is kept for each duplicate `run_seq`.
        """
        if job_id is None:
            self.append(source_ledger.history(), self.next_batch())
            return
        latest = source_ledger.last(job_id)
        commits_df = to_ledger_schema(source_ledger.history([job_id])).withColumn(
            "peak", lit(latest and latest.peak)
        )
        commit_json = to_json(
            struct("*"),
            {
                "ignoreNullFields": "false",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            },
        )
        deduped_df = commits_df.groupBy("job_id", "run_seq").agg(
            max_by(commit_json, struct(*COMMIT_ORDER))
        )
        with self._writing():
            self._insert(deduped_df.toLocalIterator())

    def history(self, job_ids: Sequence[str] | None = None) -> DataFrame:
        return self.commits(job_ids)

    def last(self, job_id: str) -> Commit | None:
        rows = self._run(
            "SELECT line FROM tidemark_commits WHERE job_id = ? ORDER BY run_seq DESC LIMIT 1",
            job_id,
        )
        candidates = [
            self._last_folded(job_id)[0],
            *(commit_from_record(json.loads(line)) for (line,) in rows),
        ]
        return max(
            filter(None, candidates), key=lambda commit: commit.run_seq, default=None
        )

    def commit(
        self,
        job_id: str,
        previous: Commit | None,
        position: Position,
        rows_in: int | None = None,
        output_path: str | None = None,
    ) -> Commit:
        record = build_commit_record(job_id, previous, position, rows_in, output_path)
        # The first check caches the batch lookup, so the check under the lock rarely has to read batches.
        self.check_current(job_id, previous)
        with self._writing():
            self.check_current(job_id, previous)
            self._insert([(job_id, record["run_seq"], json.dumps(record))])
        if self.root is not None:
            self._tidy(run_seq=record["run_seq"])
        return commit_from_record(record)

    def next_batch(self) -> int:
        [(last_batch,)] = self._run("SELECT MAX(batch) FROM tidemark_batches")
        return (last_batch or 0) + 1

    def append(self, commits_df: DataFrame, batch: int) -> None:
        if self.root is None:
            raise SettingsError(
                "commits for many jobs or chunks at once need a ledger with a folder"
            )
        folder = f"batches/{uuid.uuid4().hex}"
        baseline = Snapshot(tick=self._tick())
        staged_df = self._write(to_ledger_schema(commits_df), self.root / folder)
        _reject_stale_commits(staged_df, self.recent())
        with self._writing():
            if batch != self.next_batch():
                raise StaleOffsetError(f"the ledger's next batch is not {batch}")
            if (
                concurrent_df := self._singles_since(baseline, None, None, None)
            ) is not None:
                _reject_stale_commits(staged_df, concurrent_df)
            self._run("INSERT INTO tidemark_batches VALUES (?, ?)", batch, folder)
        self._tidy(batch=batch)

    def _snapshot(self) -> Snapshot:
        rows = self._run(
            "SELECT note FROM tidemark_snapshots ORDER BY snapshot_no DESC LIMIT 1"
        )
        return next(
            (Snapshot(**json.loads(metadata_json)) for (metadata_json,) in rows),
            Snapshot(),
        )

    def _publish(self, snapshot: Snapshot) -> bool:
        with suppress(StaleOffsetError):
            with self._writing():
                self._run(
                    "INSERT INTO tidemark_snapshots VALUES (?, ?)",
                    snapshot.number,
                    json.dumps(asdict(snapshot)),
                )
            return True
        return False

    def _tick(self) -> int:
        return self._run("SELECT tick FROM tidemark_clock")[0][0]

    def _batch_folders(self, start: int, end: int) -> list[Location]:
        rows = self._run(
            "SELECT folder FROM tidemark_batches WHERE batch >= ? AND batch < ?",
            start,
            end,
        )
        if rows and self.root is None:
            raise SettingsError(
                "this ledger has batches, and needs the folder that they lie in"
            )
        return [self.root / folder for (folder,) in rows]

    def _singles_since(
        self,
        snapshot: Snapshot,
        batched_df: DataFrame | None,
        job_ids: Sequence[str] | None,
        tick: int | None,
    ) -> DataFrame | None:
        job_filter = (
            ""
            if job_ids is None
            else f" AND job_id IN ({', '.join(['NULL', *'?' * len(job_ids)])})"
        )
        tick_range = snapshot.tick, self._tick() if tick is None else tick
        rows = self._run(
            f"SELECT line FROM tidemark_commits WHERE tick > ? AND tick <= ?{job_filter}",
            *tick_range,
            *job_ids or (),
        )
        if not rows:
            return None
        return create_local_df(self._spark, rows, "line string").select(
            inline(array(from_json("line", SCHEMA)))
        )

    @contextmanager
    def _writing(self) -> Iterator[None]:
        """Run an exclusive write transaction. A duplicate key raises `StaleOffsetError`."""
        self._is_writing = True
        try:
            self._run("UPDATE tidemark_clock SET tick = tick + 1")
            yield
            self._connection.commit()
        except BaseException as error:
            self._connection.rollback()
            if isinstance(error, self._connection.IntegrityError):
                raise StaleOffsetError(
                    "another writer has already taken this number"
                ) from error
            raise
        finally:
            self._is_writing = False

    def _insert(self, rows: Iterable[tuple]) -> None:
        statement = "INSERT INTO tidemark_commits VALUES (?, ?, ?, ?)"
        tick = self._tick()
        with closing(self._connection.cursor()) as cursor:
            cursor.executemany(
                statement.replace("?", self._mark), ((*row, tick) for row in rows)
            )

    def _run(self, statement: str, *values: object) -> list[tuple]:
        with closing(self._connection.cursor()) as cursor:
            cursor.execute(statement.replace("?", self._mark), values)
            rows = cursor.fetchall() if cursor.description else []
        if not self._is_writing:
            self._connection.commit()
        return rows


def _reject_stale_commits(new_df: DataFrame, existing_df: DataFrame) -> None:
    max_seq_df = existing_df.groupBy("job_id").agg(F.max("run_seq").alias("reached"))
    joined_df = (
        new_df.groupBy("job_id")
        .agg(F.min("run_seq").alias("run_seq"))
        .join(max_seq_df, "job_id")
    )
    if (
        conflict := joined_df.where(col("run_seq") <= col("reached")).first()
    ) is not None:
        raise StaleOffsetError(
            f"job {conflict.job_id} already has commit {conflict.reached}"
        )
