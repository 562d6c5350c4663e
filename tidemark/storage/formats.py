"""File formats for output directories. Every format round-trips values losslessly."""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, Observation
from pyspark.sql.functions import assert_true, col, from_csv
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.columns import column, compute_once, count_rows
from tidemark.storage.locations import Location
from tidemark.storage.manifests import flat_map_rows
from tidemark.storage.task_files import iter_line_blocks, iter_parquet_batches

SCHEMA_FILE = "_schema.json"

# RFC 4180 quoting, no whitespace trimming, and microsecond-precision timestamps.
_CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def csv_write_options() -> dict[str, str]:
    """Return options that write a header per file, nulls as empty fields and empty strings quoted."""
    return {**_CSV_DIALECT, "header": "true", "lineSep": "\n"}


def csv_read_options() -> dict[str, str]:
    """Return options that read `csv_write_options` output losslessly and fail on malformed rows.

    Spark converts every value equal to `nullValue` to null, even if quoted. Using a sentinel that
    never occurs in the data ensures that only unquoted empty fields are read as null.
    """
    null_sentinel = uuid.uuid4().hex
    return {
        **csv_write_options(),
        "multiLine": "true",
        "nullValue": null_sentinel,
        "mode": "FAILFAST",
    }


class Format(ABC):
    """Base class for reading and writing directories that store their schema alongside the data."""

    def write(
        self,
        rows: DataFrame,
        folder: Location,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> int:
        """Write `rows` to a new directory and return the row count."""
        observation = Observation()
        observed_df = self._arrange(rows).observe(
            observation, count_rows().alias("rows")
        )
        self._configure(observed_df.write).partitionBy(*partition_by).save(
            folder.path, **options
        )
        save_schema(rows.schema, folder)
        return observation.get["rows"]

    def read(
        self, folders: Sequence[Location], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given directories, defaulting to the schema stored in the last one."""
        reader = folders[-1].spark.read.schema(schema or load_schema(folders[-1]))
        return self._open(reader).load([folder.path for folder in folders])

    @abstractmethod
    def read_listed(self, manifest_df: DataFrame, schema: StructType) -> DataFrame:
        """Read a manifest's files (`label`, `file_path`, `length`) on executors, returning `label` and `row`."""

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows

    @abstractmethod
    def _configure(self, writer: DataFrameWriter) -> DataFrameWriter: ...

    @abstractmethod
    def _open(self, reader: DataFrameReader) -> DataFrameReader: ...


@dataclass(frozen=True)
class Parquet(Format):
    """Parquet format. Supports all Spark types, including nested ones."""

    def read_listed(self, manifest_df: DataFrame, schema: StructType) -> DataFrame:
        arrow_schema = to_arrow_schema(schema.toNullable())

        def read_file(_label: str, path: str) -> Iterator[list]:
            for batch in iter_parquet_batches(path, arrow_schema.names):
                columns = [
                    (
                        batch[field.name].cast(field.type)
                        if field.name in batch.schema.names
                        else pa.nulls(len(batch), field.type)
                    )
                    for field in arrow_schema
                ]
                yield [pa.StructArray.from_arrays(columns, fields=list(arrow_schema))]

        return flat_map_rows(
            manifest_df.select("label", "file_path"),
            ["label"],
            read_file,
            StructType().add("row", schema),
        )

    def _configure(self, writer: DataFrameWriter) -> DataFrameWriter:
        return writer.format("parquet")

    def _open(self, reader: DataFrameReader) -> DataFrameReader:
        return reader.format("parquet")


@dataclass(frozen=True)
class Csv(Format):
    """CSV format with a header. `single_file` writes a chunk in one task, so use it only for small chunks.

    Values may contain line breaks, so files are not splittable; `rows_per_file` limits their size.
    Each file is sorted by the `sort_by` columns that are present in the data.
    """

    single_file: bool = False
    rows_per_file: int = 2_000_000
    sort_by: Sequence[str] = ()

    def read_listed(self, manifest_df: DataFrame, schema: StructType) -> DataFrame:
        def read_file(_label: str, path: str, length: int) -> Iterator[list]:
            for offsets, lines in iter_line_blocks(path, 0, length, honour_quotes=True):
                yield [lines if offsets[0] else lines[1:]]

        lines_df = flat_map_rows(
            manifest_df.select("label", "file_path", "length"),
            ["label"],
            read_file,
            "text binary",
        )
        parsed_row = from_csv(
            col("text").cast("string"), schema.toNullable().toDDL(), csv_read_options()
        )
        return compute_once(lines_df, "row", parsed_row).drop("text")

    def _arrange(self, rows: DataFrame) -> DataFrame:
        if len(rows.columns) == 1:
            # A null in the only column would be written as an empty line, which readers skip.
            not_null_check = assert_true(
                column(rows.columns[0]).isNotNull(), "CSV cannot hold a lone null"
            )
            rows = rows.where(not_null_check.isNull())
        rows = rows.repartition(1) if self.single_file else rows
        sort_columns = [column(name) for name in self.sort_by if name in rows.columns]
        return rows.sortWithinPartitions(sort_columns) if sort_columns else rows

    def _configure(self, writer: DataFrameWriter) -> DataFrameWriter:
        max_records = 0 if self.single_file else self.rows_per_file
        return writer.format("csv").options(
            **csv_write_options(), maxRecordsPerFile=max_records
        )

    def _open(self, reader: DataFrameReader) -> DataFrameReader:
        return reader.format("csv").options(**csv_read_options())


PARQUET = Parquet()
CSV = Csv()


def save_schema(schema: StructType, folder: Location) -> None:
    (folder / SCHEMA_FILE).write_text(schema.json())


def load_schema(folder: Location) -> StructType:
    return StructType.fromJson(json.loads((folder / SCHEMA_FILE).read_text()))
