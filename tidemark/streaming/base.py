"""Streaming file source helpers and a base class for exactly-once micro-batch writes."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidemark import tuning
from tidemark.storage.batches import BatchStore
from tidemark.storage.locations import Location

log = logging.getLogger(__name__)


def watch_folder(
    folder: Location,
    schema: StructType | str,
    format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that arrive in `folder` or its subdirectories.

    By default Spark ignores files more than a week older than the newest one. Files moved in
    from elsewhere can easily be that old, so `maxFileAge` is effectively disabled.
    """
    reader = folder.spark.readStream.schema(schema).format(format)
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        "maxFilesPerTrigger": files_per_batch,
    }
    return reader.options(
        **{name: value for name, value in options.items() if value}
    ).load(folder.path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


class _ConfiguredWriter(DataStreamWriter):
    """A writer that applies settings at query start. The query keeps a copy and the session is restored."""

    def __init__(self, stream_df: DataFrame, settings: Mapping[str, str]):
        super().__init__(stream_df)
        self._session = stream_df.sparkSession
        self._settings = settings

    def start(self, *args, **options) -> StreamingQuery:
        with tuning.applied(self._session, self._settings):
            return super().start(*args, **options)


@dataclass(frozen=True)
class BatchedStream(ABC):
    """Base class for streams that commit all outputs of a micro-batch as one numbered directory.

    Spark replays the last batch after a crash. Replays are idempotent: a batch depends only on
    earlier batches, and its write is skipped if its directory already exists.
    """

    root: Location

    @property
    def batches(self) -> BatchStore:
        return BatchStore(self.root / "output")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = _ConfiguredWriter(stream_df, self._settings)
        return writer.foreachBatch(self.store).option(
            "checkpointLocation", (self.root / "progress").path
        )

    @property
    def _settings(self) -> Mapping[str, str]:
        return {}

    def store(self, batch: DataFrame, number: int) -> None:
        if (self.batches.root / number).exists():
            log.info("batch %d was stored before the stream stopped", number)
            # Stateful operators only commit their state when the batch is evaluated.
            batch.write.format("noop").mode("overwrite").save()
        else:
            with self.batches.writing(number) as staging_dir:
                self._write(batch, staging_dir, number)

    @abstractmethod
    def _write(self, batch: DataFrame, staging_dir: Location, number: int) -> None: ...
