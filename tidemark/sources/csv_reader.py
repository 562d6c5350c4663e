"""Shared CSV record reader for text and typed sources, used by single-job and multi-job runs.

Uncompressed files are split across tasks. Lines may end in LF or CRLF, and records may have any number
of fields. Every non-empty line belongs to exactly one record, whether well-formed or malformed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, substr, transform, when

from tidemark.errors import SettingsError
from tidemark.functions.columns import compute_once
from tidemark.functions.csv_fields import split_line, unquote
from tidemark.sources.framing import merge_multiline_records
from tidemark.sources.text_files import (
    opens_file,
    add_line_offsets,
    with_file_metadata,
    strip_carriage_return,
)
from tidemark.storage.locations import FileSet
from tidemark.storage.manifests import flat_map_rows, read_manifest_lines
from tidemark.storage.task_files import CODECS, iter_line_blocks

_BYTE_ORDER_MARK = "\ufeff"

# For files up to this size, reading the header already reads the whole file.
_SMALL_FILE_BYTES = 1024 * 1024


@dataclass(frozen=True)
class CsvReader:
    """CSV reader and format options. Each line is a record unless `multi_line` allows quoted line breaks.

    In multiline mode, a quote that is not closed within `longest_record` bytes is treated as malformed.

    Each record has its `line_text` and its still-quoted `fields`, which are null if the quoting is malformed.
    `opens_file` is true for a record at the very start of a file, whether or not it is a `header`.
    """

    header: bool = False
    multi_line: bool = False
    sep: str = ","
    longest_record: int = 16 * 1024 * 1024

    def __post_init__(self) -> None:
        if len(self.sep) != 1 or self.sep in '"\r\n':
            raise SettingsError(
                f"the separator is one character, and no quote or line end, not {self.sep!r}"
            )

    @classmethod
    def split_off(
        cls, options: Mapping[str, object]
    ) -> tuple[CsvReader, dict[str, object]]:
        """Build a reader from a source's options and return it with the remaining options."""
        remaining = dict(options)
        parsers = {"bool": _parse_bool, "str": str, "int": int}
        parsed = {
            f.name: parsers[f.type](remaining.pop(f.name))
            for f in fields(cls)
            if f.name in remaining
        }
        return cls(**parsed), remaining

    def records(self, files: FileSet) -> DataFrame:
        """Read records from any file system, adding their `file_path` and a `near_start` flag."""
        if self.multi_line:
            lines_df = add_line_offsets(
                with_file_metadata(files.load("text", lineSep="\n"))
            )
            return self._framed(lines_df, "file_path").withColumn(
                "near_start", col("opens_file")
            )
        flag_cols = {"opens_file": opens_file(), "near_start": col("split_start") == 0}
        return self._split(
            with_file_metadata(files.load("text")).withColumns(flag_cols)
        )

    def listed_records(
        self, files_df: DataFrame, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Read records from the files in a manifest, carrying over each file's `file_id` and `keep_cols`.

        A file-level error is reported in `fault` on a separate row.
        """
        text = when(col("line_start") == 0, _strip_bom(col("line_text"))).otherwise(
            col("line_text")
        )

        def read_lines(
            manifest_df: DataFrame, keep_cols: Sequence[str] = ()
        ) -> DataFrame:
            from_start_df = manifest_df.withColumn("start", lit(0).cast("long"))
            return read_manifest_lines(from_start_df, kept=keep_cols).withColumn(
                "line_text", text
            )

        candidates_df = (
            files_df.where("may_span") if "may_span" in files_df.columns else files_df
        )
        return self._framed(
            read_lines(files_df, keep_cols),
            "file_id",
            keep_cols,
            read_lines(candidates_df),
        )

    def with_headers(self, files_df: DataFrame) -> DataFrame:
        """Read each manifest file's first record and add its values as `columns`, or an error as `fault`.

        `columns` is null for an empty file and empty if the record is malformed. `may_span` is false for a
        small file with no quoted line breaks, which lets `listed_records` scan it only once.
        """
        multi_line = self.multi_line
        max_bytes = self.longest_record
        small_file_limit = min(max_bytes, _SMALL_FILE_BYTES) if multi_line else 0

        def read_first_record(path: str, length: int, *_args) -> Iterator[list]:
            blocks = (
                texts
                for _, texts in iter_line_blocks(
                    path, 0, min(length, max_bytes), True, multi_line
                )
            )
            if length > small_file_limit or path.rpartition(".")[2] in CODECS:
                yield [next((texts[:1] for texts in blocks), [None]), [multi_line]]
                return
            all_blocks = list(blocks)
            may_span = any(
                pc.match_substring(texts, "\n").true_count for texts in all_blocks
            )
            yield [all_blocks[0][:1] if all_blocks else [None], [may_span]]

        input_df = files_df.select(
            "file_path", "length", *(set(files_df.columns) - {"file_path", "length"})
        )
        text = strip_carriage_return(_strip_bom(col("first").cast("string")))
        column_names = coalesce(
            transform(split_line(text, self.sep), unquote),
            when(text.isNotNull(), array()),
        )
        return (
            flat_map_rows(
                input_df,
                files_df.columns,
                read_first_record,
                "first binary, may_span boolean",
                "fault",
            )
            .withColumn("columns", column_names)
            .drop("first")
        )

    def _framed(
        self,
        df: DataFrame,
        file_col: str,
        keep_cols: Sequence[str] = (),
        candidates_df: DataFrame | None = None,
    ) -> DataFrame:
        if self.multi_line:
            df = merge_multiline_records(
                df, file_col, self.sep, self.longest_record, keep_cols, candidates_df
            )
        derived_cols = {
            "opens_file": col("line_start") == 0,
            "line_text": strip_carriage_return(col("line_text")),
        }
        return self._split(df.withColumns(derived_cols))

    def _split(self, records_df: DataFrame) -> DataFrame:
        non_empty_df = records_df.where(~col("line_text").eqNullSafe(""))
        return compute_once(
            non_empty_df, "fields", split_line(col("line_text"), self.sep)
        )


def _parse_bool(value: object) -> bool:
    if str(value).lower() not in ("true", "false"):
        raise SettingsError(f"an option is true or false, not {value!r}")
    return str(value).lower() == "true"


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
