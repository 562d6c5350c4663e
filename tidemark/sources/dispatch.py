"""Load a source from its configuration: type, options and, optionally, columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tidemark.errors import SettingsError
from tidemark.functions.columns import column
from tidemark.functions.positions import Position
from tidemark.operators.validation import bind_by_position
from tidemark.sources.csv_files import parse_text_rows, parse_typed_rows
from tidemark.sources.csv_reader import CsvReader
from tidemark.sources.database import DatabaseTable
from tidemark.sources.families import (
    SourceGroup,
    create_csv_group,
    create_parquet_group,
    create_table_group,
)
from tidemark.storage.locations import FileSet, Location

# Column added by `Source.load_files` that holds each row's source file path.
FILE_PATH_COLUMN = "_file_path"

_REQUIRED_OPTIONS = {
    "csv": ("path",),
    "parquet": ("path",),
    "mysql": ("url", "table"),
    "jdbc": ("url", "table"),
}

# Spark options that control value parsing for a typed CSV source.
_VALUE_OPTIONS = {
    "dateFormat",
    "emptyValue",
    "ignoreLeadingWhiteSpace",
    "ignoreTrailingWhiteSpace",
    "locale",
    "nanValue",
    "negativeInf",
    "nullValue",
    "positiveInf",
    "timeZone",
    "timestampFormat",
    "timestampNTZFormat",
}


@dataclass(frozen=True)
class Source:
    """Configuration of a data source. `type` must exactly match one of the following.

    - `csv`: requires `path` and accepts the `CsvReader` options `header` and `multi_line` (both false by
      default), `sep` and `longest_record`. Without a `schema`, every column is a string; with one, Spark's
      value parsing options apply, such as `timestampFormat`. A malformed record becomes a row of nulls,
      which jobs count as invalid, and does not affect other records. Files with mismatched headers are
      rejected unless `schema` or `columns` binds their columns by position.
    - `parquet`: requires `path`.
    - `mysql` or `jdbc`: requires `url` and `table`; set `split_by` and `connections` for a parallel
      read. `horizon` is the query for `DatabaseTable.read_settled`, which defers rows that open
      transactions could still precede; MySQL has a default, and an empty string disables it. Other
      options, such as `user`, are passed as connection properties.

    `schema` declares column types as a DDL string. Alternatively, `columns` renames the leading
    columns by position and drops the rest.
    """

    type: str
    options: Mapping[str, object] = field(default_factory=dict)
    schema: str | None = None
    columns: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.type not in _REQUIRED_OPTIONS:
            raise SettingsError(
                f"source type {self.type!r} is not supported; use one of {', '.join(_REQUIRED_OPTIONS)}"
            )
        for option in _REQUIRED_OPTIONS[self.type]:
            if not self.options.get(option):
                raise SettingsError(f"a {self.type} source needs the option {option!r}")
        if self.type == "csv":
            _, value_options = CsvReader.split_off(self._file_options)
            if unknown := sorted(
                set(value_options) - (_VALUE_OPTIONS if self.schema else set())
            ):
                raise SettingsError(
                    f"the CSV options {unknown} are unknown, or can only be used with a schema"
                )

    @property
    def is_database(self) -> bool:
        return "url" in _REQUIRED_OPTIONS[self.type]

    def table(self, spark: SparkSession) -> DatabaseTable:
        """Build the `DatabaseTable` for a database source."""
        options = {name: str(value) for name, value in self.options.items()}
        url = options.pop("url")
        table = options.pop("table")
        options.pop("horizon", None)
        split_by = options.pop("split_by", None)
        connections = int(options.pop("connections", "1"))
        return DatabaseTable(spark, url, table, split_by, connections, options)

    def load(
        self,
        spark: SparkSession,
        cursor: str | None = None,
        start: Position | None = None,
    ) -> DataFrame:
        """Load the source. Database sources also accept a job's `cursor` and `start` position."""
        if not self.is_database:
            return self.load_files(spark).drop(FILE_PATH_COLUMN)
        df = _read_database(spark, self, cursor, start)
        return df if self.columns is None else bind_by_position(df, self.columns)

    def load_each(self, names_df: DataFrame) -> SourceGroup:
        """Open a group of sources that differ from this one only in location and header setting.

        `names_df` has distinct (`name`, `header`) rows. Each name is either a directory under `path` or
        the value substituted for `{}` in `table`.
        """
        spark = names_df.sparkSession
        if self.is_database:

            def load_table(name: str) -> DataFrame:
                table = str(self.options["table"]).replace("{}", name)
                return replace(self, options={**self.options, "table": table}).load(
                    spark
                )

            return create_table_group(names_df, load_table)
        root = Location(spark, self.options["path"])
        if self.type == "parquet":
            return create_parquet_group(root, names_df)
        return create_csv_group(
            root, names_df, CsvReader.split_off(self._file_options)[0]
        )

    def list_files(self, spark: SparkSession) -> DataFrame:
        """List the `file_path`, `length` and `modified` time of each source file without opening it."""
        options = self._file_options if self.type == "parquet" else {}
        files_df = FileSet(spark, self.options["path"]).load("binaryFile", **options)
        metadata_cols = (
            f"_metadata.{name}"
            for name in ("file_path", "file_size", "file_modification_time")
        )
        return files_df.select(*metadata_cols).toDF("file_path", "length", "modified")

    def load_files(
        self, spark: SparkSession, file_keys: Sequence[int] | None = None
    ) -> DataFrame:
        """Load a file source with `FILE_PATH_COLUMN`, optionally limited to `file_keys` (see `FileSet`)."""
        files = FileSet(spark, self.options["path"], file_keys)
        if self.type == "csv":
            df = self._csv_records(files).select(
                "row.*", col("file_path").alias(FILE_PATH_COLUMN)
            )
        else:
            df = files.load("parquet", self.schema, **self._file_options)
            df = df.select("*", col("_metadata.file_path").alias(FILE_PATH_COLUMN))
        return (
            df
            if self.columns is None
            else bind_by_position(df, self.columns, kept=[FILE_PATH_COLUMN])
        )

    def broken_records(self, spark: SparkSession) -> DataFrame:
        """Return `file_path`, `line_text` and `reason` for malformed CSV records, which load as null rows."""
        if self.type != "csv":
            raise SettingsError(f"a {self.type} source has no broken records")
        records_df = self._csv_records(FileSet(spark, self.options["path"]))
        return records_df.dropna(subset="reason").select(
            "file_path", "line_text", "reason"
        )

    @property
    def _file_options(self) -> dict[str, object]:
        return {name: value for name, value in self.options.items() if name != "path"}

    def _csv_records(self, files: FileSet) -> DataFrame:
        reader, value_options = CsvReader.split_off(self._file_options)
        if self.schema is None:
            return parse_text_rows(reader.records(files), reader, self.columns)
        return parse_typed_rows(
            reader.records(files), reader, self.schema, value_options
        )


def _read_database(
    spark: SparkSession,
    source: Source,
    cursor: str | None = None,
    start: Position | None = None,
) -> DataFrame:
    table = source.table(spark)
    if cursor is None:
        df = table.read()
    else:
        source_cursor = table.name_of(cursor, source.columns)
        horizon_query = source.options.get(
            "horizon", table.default_horizon(source_cursor)
        )
        table = table.balanced_after(source_cursor, start)
        df = (
            table.read_settled(source_cursor, horizon_query)
            if horizon_query
            else table.read()
        )
    if source.schema is None:
        return df
    declared_schema = StructType.fromDDL(source.schema)
    return df.select([column(f.name).cast(f.dataType) for f in declared_schema])
