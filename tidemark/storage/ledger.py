"""The ledger: an append-only table of the positions that jobs have committed.

A single launch writes a one-line file `jobs/<job_id>/<run_seq>.json`. A multi-job operation writes
a Parquet directory `batches/<number>`. Each path can be created only once, which rejects any
writer that started from stale state.

Conflicts between the two are resolved without locks. Each writer makes itself visible before checking
for the other: a batch aborts if it finds a conflicting commit file, while a single commit preempts an
in-flight batch by claiming its number, or rolls back if that batch has already committed for the same job.

A job's position comes from its latest commit, not its highest offset, so a rewind is just another commit.

Writers periodically compact the ledger into a *snapshot*: each job's latest commit, plus the earlier ones as
Parquet. Positions are read from the snapshot and the short *tail* of later commits, so read cost does not
grow with the history. Snapshots are derived data; the commit files and batches are left unchanged.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, greatest, inline, lit, struct

from tidemark.errors import SettingsError, StaleOffsetError
from tidemark.functions.columns import create_local_df
from tidemark.functions.positions import Position
from tidemark.functions.times import timestamp_ntz_lit
from tidemark.storage.batches import BatchStore
from tidemark.storage.locations import DRAFTS, Draft, Location
from tidemark.storage.manifests import flat_map_rows, tasks_can_open
from tidemark.storage.scratch import checkpoint
from tidemark.storage.task_files import children, read_numbered_files

log = logging.getLogger(__name__)

COLUMN_TYPES = {
    "job_id": "string",
    "run_seq": "bigint",
    "offset_value": "bigint",
    "rows_in": "bigint",
    "output_path": "string",
    "committed_at": "timestamp_ntz",
    "offset_key": "string",
    # Set if the chunk is stored in a directory shared by many jobs rather than in its own.
    "output_batch": "bigint",
    # Set if the chunk has its own directory, but the path differs from the chunk's name.
    "output_folder": "string",
    # Set if an earlier commit of the job may have had a higher offset.
    "peak": "bigint",
}
SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items())

# A job's commits are ordered by these columns; the latest commit takes precedence.
COMMIT_ORDER = ("run_seq", "committed_at", "offset_value")

# Marks a compacted ledger and contains the name of the sibling directory that holds the archived commits.
ARCHIVE_MARKER_FILE = "archive.txt"

# Number of single commits that a job may add to the tail for each batch allowed in the tail.
_SINGLE_COMMITS_PER_BATCH = 4

_JOB_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def check_job_id(job_id: object) -> None:
    """Validate that a job ID contains only path-safe characters, since it is used in file and directory names."""
    if not isinstance(job_id, str) or not _JOB_ID.fullmatch(job_id):
        raise SettingsError(
            f"a job id starts with a letter or digit and may go on with '_.-', not {job_id!r}"
        )


@dataclass(frozen=True)
class Commit:
    """A committed position. `peak` is the highest offset that the job has ever committed."""

    job_id: str
    run_seq: int
    position: Position
    peak: int
    rows_in: int | None = None
    output_path: str | None = None


def next_run_seq(previous: Commit | None) -> int:
    return 1 if previous is None else previous.run_seq + 1


def candidate_job_ids(folder: str) -> list[str]:
    """Return the prefixes of a directory name that could be job IDs."""
    return [folder[: match.start()] for match in re.finditer("_", folder)]


@dataclass(frozen=True)
class Snapshot:
    """Metadata for a snapshot covering batches up to `batch` and, in a database ledger, commits up to `tick`.

    Each of the `folders` holds part of the `commits`; the last also holds each job's latest commit in `heads`.
    """

    number: int = 0
    batch: int = 0
    tick: int = 0
    folders: list[str] = field(default_factory=list)


class Ledger:
    """A commit log stored under a root directory, which need not exist yet.

    A snapshot is taken once `tail` batches have accumulated since the previous one.
    """

    # Whether commits rely on atomic renames, in which case output writes can rely on them too.
    renames = True

    def __init__(self, root: Location, tail: int = 16):
        if self.renames and not root.renames_atomically:
            raise SettingsError(
                f"{root.path} cannot rename atomically; use a DatabaseLedger there"
            )
        self.root, self._tail = root, tail
        # Per-job lookup cache. Batches are immutable, so entries stay valid until a new batch is added.
        self._found: dict[str, tuple[int, Commit | None, int | None]] = {}

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @classmethod
    def starting_with(cls, root: Location, commits_df: DataFrame) -> Ledger:
        """Create a ledger initialized with a copy of `commits_df`."""
        ledger = cls(root)
        ledger.append(commits_df, 1)
        return ledger

    def commits(self, job_ids: Sequence[str] | None = None) -> DataFrame:
        """Return all commits as of this call, optionally filtered to a few jobs."""
        snapshot = self._snapshot()
        snapshot_df = self._read(
            [self.root / folder / "commits" for folder in snapshot.folders], job_ids
        )
        return self._together(
            snapshot_df, *self._since(snapshot, self.next_batch(), job_ids)
        )

    def recent(self) -> DataFrame:
        """Return the snapshot heads and the tail, which include each job's latest commit, without a full scan."""
        snapshot = self._snapshot()
        return self._together(
            self._heads(snapshot), *self._since(snapshot, self.next_batch())
        )

    def batch(self, number: int) -> DataFrame:
        """Return the commits in batch `number`."""
        return self._read(self._batch_folders(number, number + 1))

    def history(self, job_ids: Sequence[str] | None = None) -> DataFrame:
        """Like `commits`, but include commits archived by compaction, which still reference their output paths."""
        commits_df = self.commits(job_ids)
        marker_file = self.root / ARCHIVE_MARKER_FILE
        if not marker_file.exists():
            return commits_df
        archived_df = self.spark.read.schema(SCHEMA).parquet(
            (self.root.parent / marker_file.read_text()).path
        )
        return commits_df.unionByName(_filter_by_jobs(archived_df, job_ids))

    def last(self, job_id: str) -> Commit | None:
        """Return the job's latest commit, or None if it has never committed."""
        head, _ = self._last_folded(job_id)
        start_seq = next_run_seq(head)
        run_seq = _find_last_consecutive(
            start_seq, lambda seq: self._file(job_id, seq).exists()
        )
        return (
            head
            if run_seq < start_seq
            else commit_from_record(json.loads(self._file(job_id, run_seq).read_text()))
        )

    def names(self, folder: str) -> bool:
        """Return whether a commit references the directory `<job_id>_<suffix>`, trying every job ID prefix."""
        return (
            not self.history(candidate_job_ids(folder))
            .where(col("output_path") == folder)
            .isEmpty()
        )

    def check_current(self, job_id: str, previous: Commit | None) -> None:
        """Raise `StaleOffsetError` unless `previous` is still the job's latest commit."""
        if next_run_seq(self.last(job_id)) != next_run_seq(previous):
            raise StaleOffsetError(
                f"job {job_id} has committed since this launch read its offset"
            )

    def commit(
        self,
        job_id: str,
        previous: Commit | None,
        position: Position,
        rows_in: int | None = None,
        output_path: str | None = None,
    ) -> Commit:
        """Write the commit that follows `previous`. Raises `StaleOffsetError` if another writer already has."""
        record = build_commit_record(job_id, previous, position, rows_in, output_path)
        commit_file = self._file(job_id, record["run_seq"])
        with Draft(self.root) as staging_dir:
            (staging_dir / "commit.json").write_text(json.dumps(record) + "\n")
            try:
                (staging_dir / "commit.json").move_to(commit_file)
            except FileExistsError as error:
                raise StaleOffsetError(
                    f"job {job_id} already has commit {record['run_seq']}"
                ) from error
            self._preempt_batch()
            _, batched_seq = self._last_folded(job_id)
            if batched_seq is not None and batched_seq >= record["run_seq"]:
                commit_file.move_to(staging_dir / "withdrawn.json")
                raise StaleOffsetError(
                    f"a batch has moved job {job_id} since this launch read its offset"
                )
        self._tidy(run_seq=record["run_seq"])
        return commit_from_record(record)

    def next_batch(self) -> int:
        """Return the batch number to pass to `append`. Call this before reading the commits it depends on."""
        return (
            _find_last_consecutive(
                1, lambda number: (self.root / "batches" / number).exists()
            )
            + 1
        )

    def append(self, commits_df: DataFrame, batch: int) -> None:
        """Append commits atomically. A missing `committed_at` defaults to now, other missing columns to null.

        Raises `StaleOffsetError` if the batch already exists or one of the jobs has committed concurrently.
        """
        if batch > self.next_batch():
            raise SettingsError(f"batch {batch} would leave a gap")
        with Draft(self.root / "batches") as staging_dir, Draft(
            self.root / "arriving" / batch
        ) as in_flight_marker:
            staged_df = self._write(to_ledger_schema(commits_df), staging_dir)
            in_flight_marker.make_folder()
            if (self.root / "jobs").exists():
                keys_df = staged_df.select("job_id", "run_seq")
                conflict = (
                    self._singles_from(keys_df)
                    .join(keys_df, keys_df.columns, "left_semi")
                    .first()
                )
                if conflict is not None:
                    raise StaleOffsetError(
                        f"job {conflict.job_id} already has commit {conflict.run_seq}"
                    )
            try:
                staging_dir.move_to(self.root / "batches" / batch)
            except FileExistsError as error:
                raise StaleOffsetError(
                    f"the ledger already has batch {batch}"
                ) from error
        self._tidy(batch=batch)

    def take_snapshot(self) -> bool:
        """Compact the tail into a new snapshot. Returns False on a harmless conflict with another writer."""
        previous = self._snapshot()
        end = self.next_batch()
        tick = self._tick()
        batched_df, singles_df = self._since(previous, end, through_tick=tick)
        snapshot_dir = f"snapshots/{uuid.uuid4().hex}"
        # Full-history reads load all of these directories, so merge them before the list grows too long.
        retained_dirs = previous.folders if len(previous.folders) < self._tail else []
        merged_df = self._read(
            [
                self.root / folder / "commits"
                for folder in previous.folders[len(retained_dirs) :]
            ]
        )
        self._write(
            self._together(merged_df, batched_df, singles_df),
            self.root / snapshot_dir / "commits",
        )
        self._write(
            self._folded(self._heads(previous), batched_df, singles_df),
            self.root / snapshot_dir / "heads",
        )
        return self._publish(
            Snapshot(previous.number + 1, end - 1, tick, [*retained_dirs, snapshot_dir])
        )

    def _tidy(self, batch: int = 0, run_seq: int = 1) -> None:
        """Take a snapshot if one is due. Errors are only logged because the preceding commit already succeeded."""
        try:
            is_tail_full = (
                batch >= self._tail and batch - self._snapshot().batch >= self._tail
            )
            if is_tail_full or run_seq % (_SINGLE_COMMITS_PER_BATCH * self._tail) == 0:
                self.take_snapshot()
        except Exception:
            log.exception("the ledger's snapshot failed, and is left to a later commit")

    def _snapshot(self) -> Snapshot:
        number = _find_last_consecutive(1, lambda number: self._note(number).exists())
        return (
            Snapshot(**json.loads(self._note(number).read_text()))
            if number
            else Snapshot()
        )

    def _publish(self, snapshot: Snapshot) -> bool:
        # An in-flight or newly committed batch could still force a single commit in this snapshot to roll back.
        if (
            self._is_arriving(snapshot.batch + 1)
            or self.next_batch() != snapshot.batch + 1
        ):
            return False
        with suppress(FileExistsError), Draft(self.root) as staging_dir:
            (staging_dir / "note.json").write_text(json.dumps(asdict(snapshot)))
            (staging_dir / "note.json").move_to(self._note(snapshot.number))
            return True
        return False

    def _tick(self) -> int:
        return 0

    def _is_arriving(self, batch: int) -> bool:
        return bool((self.root / "arriving" / batch / DRAFTS).names())

    def _preempt_batch(self) -> None:
        """Claim the number of an in-flight batch whose conflict check may have missed this writer's commit."""
        batch = self.next_batch()
        if self._is_arriving(batch):
            with suppress(FileExistsError), BatchStore(self.root / "batches").writing(
                batch
            ) as staging_dir:
                (staging_dir / "_preempted").write_text("")

    def _since(
        self,
        snapshot: Snapshot,
        end: int,
        job_ids: Sequence[str] | None = None,
        through_tick: int | None = None,
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the tail after `snapshot` as a pair: commits from batches below `end`, and single commits."""
        batched_df = self._read(self._batch_folders(snapshot.batch + 1, end), job_ids)
        return batched_df, self._singles_since(
            snapshot, batched_df, job_ids, through_tick
        )

    def _singles_since(
        self,
        snapshot: Snapshot,
        batched_df: DataFrame | None,
        job_ids: Sequence[str] | None,
        _tick: int | None,
    ) -> DataFrame | None:
        jobs_dir = self.root / "jobs"
        folders = (
            [jobs_dir] if job_ids is None else [jobs_dir / job_id for job_id in job_ids]
        )
        if not (folders := [folder for folder in folders if folder.exists()]):
            return None
        if not snapshot.number:
            return self._singles_in(folders)
        heads_df = self._heads(snapshot, job_ids)
        if tasks_can_open(jobs_dir):
            # Each sequence of commit files starts at run_seq 1, or right after a snapshot head or batched commit.
            jobs_df = _filter_by_jobs(_list_subfolders(jobs_dir, "job_id"), job_ids)
            known_df = self._together(heads_df, batched_df).join(
                jobs_df, "job_id", "left_semi"
            )
            new_jobs_df = jobs_df.join(heads_df, "job_id", "left_anti").withColumn(
                "run_seq", lit(1)
            )
            singles_df = self._singles_from(
                new_jobs_df.union(known_df.select("job_id", col("run_seq") + 1))
            )
        else:
            singles_df = self._singles_in(folders)
        is_in_snapshot = (col("job_id") == col("_job_id")) & (
            col("run_seq") <= col("_run_seq")
        )
        head_keys_df = heads_df.select("job_id", "run_seq").toDF("_job_id", "_run_seq")
        return checkpoint(
            singles_df.distinct().join(head_keys_df, is_in_snapshot, "left_anti")
        )

    def _singles_from(self, start_keys_df: DataFrame) -> DataFrame:
        """Read single commits from each (`job_id`, `run_seq`) up to the next gap. May return extra commits."""
        jobs_path = (self.root / "jobs").path
        if not tasks_can_open(self.root):
            return self._singles_in([self.root / "jobs"])

        def read_commit_files(job_id: str, run_seq: int) -> Iterator[list]:
            if lines := list(
                read_numbered_files(f"{jobs_path}/{job_id}", run_seq, ".json")
            ):
                yield [lines]

        valid_keys_df = start_keys_df.where(
            col("job_id").rlike(rf"\A{_JOB_ID.pattern}\z")
        )
        commit = from_json("line", SCHEMA, {"mode": "FAILFAST"})
        return flat_map_rows(
            valid_keys_df, [], read_commit_files, "line string"
        ).select(inline(array(commit)))

    def _singles_in(self, folders: Sequence[Location]) -> DataFrame:
        reader = self.spark.read.schema(SCHEMA).options(
            recursiveFileLookup=True, mode="FAILFAST"
        )
        return reader.json([folder.path for folder in folders])

    def _batch_folders(self, start: int, end: int) -> list[Location]:
        return [self.root / "batches" / number for number in range(start, end)]

    def _heads(
        self, snapshot: Snapshot, job_ids: Sequence[str] | None = None
    ) -> DataFrame | None:
        folders = [self.root / folder / "heads" for folder in snapshot.folders[-1:]]
        return self._read(folders, job_ids, f"{SCHEMA}, batched bigint")

    def _folded(
        self,
        heads_df: DataFrame | None,
        batched_df: DataFrame | None,
        singles_df: DataFrame | None,
    ) -> DataFrame:
        """Return each job's latest commit, its `peak` offset and its highest `run_seq` in any batch (`batched`)."""
        dfs = [
            heads_df,
            self._together(batched_df).withColumn("batched", col("run_seq")),
            singles_df,
        ]
        commits_df = reduce(
            lambda acc, df: acc.unionByName(df, True),
            (df for df in dfs if df is not None),
        )
        other_columns = (
            name
            for name in COLUMN_TYPES
            if name not in (*COMMIT_ORDER, "offset_key", "job_id", "peak")
        )
        latest_df = commits_df.groupBy("job_id").agg(
            F.max(struct(*COMMIT_ORDER, "offset_key", *other_columns)).alias("last"),
            F.max(greatest("offset_value", "peak")).alias("peak"),
            F.max("batched").alias("batched"),
        )
        return latest_df.select("job_id", "last.*", "peak", "batched")

    def _last_folded(self, job_id: str) -> tuple[Commit | None, int | None]:
        """Return the job's latest commit across the snapshot and batches, and its highest batched `run_seq`."""
        snapshot = self._snapshot()
        end = self.next_batch()
        if end == 1:
            return None, None
        if self._found.get(job_id, (None,))[0] != end:
            batched_df = self._read(
                self._batch_folders(snapshot.batch + 1, end), [job_id]
            )
            head = self._folded(
                self._heads(snapshot, [job_id]), batched_df, None
            ).first()
            self._found[job_id] = (
                end,
                head and commit_from_record(head.asDict()),
                head and head.batched,
            )
        return self._found[job_id][1:]

    def _read(
        self,
        folders: Sequence[Location],
        job_ids: Sequence[str] | None = None,
        schema: str = SCHEMA,
    ) -> DataFrame | None:
        paths = [folder.path for folder in folders]
        return (
            _filter_by_jobs(self.spark.read.schema(schema).parquet(*paths), job_ids)
            if paths
            else None
        )

    def _write(self, commits_df: DataFrame, folder: Location) -> DataFrame:
        commits_df.sortWithinPartitions("job_id").write.parquet(folder.path)
        return self._read([folder])

    def _together(self, *dfs: DataFrame | None) -> DataFrame:
        aligned_dfs = [df.select(*COLUMN_TYPES) for df in dfs if df is not None]
        return (
            reduce(DataFrame.union, aligned_dfs)
            if aligned_dfs
            else create_local_df(self.spark, [], SCHEMA)
        )

    def _note(self, number: int) -> Location:
        return self.root / "snapshots" / f"{number}.json"

    def _file(self, job_id: str, run_seq: int) -> Location:
        return self.root / "jobs" / job_id / f"{run_seq}.json"


def _find_last_consecutive(start: int, exists: Callable[[int], bool]) -> int:
    """Find the last number in a gapless sequence from `start`, using exponential search to avoid a listing."""
    last, step = start - 1, 1
    while exists(last + step):
        last, step = last + step, step * 2
    while step > 1:
        step //= 2
        if exists(last + step):
            last += step
    return last


def _list_subfolders(folder: Location, column_name: str) -> DataFrame:
    def list_names(path: str) -> Iterator[list]:
        yield [[child.base_name for child in children(path)]]

    return flat_map_rows(
        create_local_df(folder.spark, [(folder.path,)], "path string"),
        [],
        list_names,
        f"{column_name} string",
    )


def build_commit_record(
    job_id: str,
    previous: Commit | None,
    position: Position,
    rows_in: int | None,
    output_path: str | None,
) -> dict:
    """Build the commit that follows `previous` as a dict of plain values keyed by ledger column name."""
    check_job_id(job_id)
    return {
        "job_id": job_id,
        "run_seq": next_run_seq(previous),
        "offset_value": position.offset,
        "rows_in": rows_in,
        "output_path": output_path,
        "committed_at": _now().isoformat(timespec="microseconds"),
        "offset_key": json.dumps(position.key) if position.key else None,
        "peak": (
            position.offset if previous is None else max(previous.peak, position.offset)
        ),
    }


def to_ledger_schema(commits_df: DataFrame) -> DataFrame:
    columns = {name: col(name) for name in commits_df.columns}
    columns.setdefault("committed_at", timestamp_ntz_lit(_now()))
    return commits_df.select(
        [
            columns.get(name, lit(None)).cast(data_type).alias(name)
            for name, data_type in COLUMN_TYPES.items()
        ]
    )


def _filter_by_jobs(df: DataFrame, job_ids: Sequence[str] | None) -> DataFrame:
    return df if job_ids is None else df.where(col("job_id").isin(list(job_ids)))


def commit_from_record(record: dict) -> Commit:
    position = Position(
        record["offset_value"], tuple(json.loads(record["offset_key"] or "[]"))
    )
    return Commit(
        record["job_id"],
        record["run_seq"],
        position,
        record["peak"],
        record["rows_in"],
        record["output_path"],
    )


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
