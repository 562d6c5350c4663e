"""Deduplicate lines across a corpus, removing those within a small edit distance of an earlier line.

Exact duplicates are found by hash. The remaining lines are matched by the segment-partition join in
`edit_join`. No text is shuffled until the candidate pairs are known.

The default kernels use only built-in Spark functions. `edit_batches.NUMPY_KERNELS` gives the same result
with far less CPU time, but requires Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    posexplode_outer,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.functions.columns import count_rows
from tidemark.llm.edit_join import NATIVE_KERNELS, Kernels, find_near_duplicate_lines
from tidemark.llm.segments import EditTolerance
from tidemark.operators.joins import lookup_join, with_join_hint
from tidemark.storage.scratch import ScratchScope, store

_LINE_KEY = ["doc_id", "line_no"]


def find_duplicate_lines(
    docs: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    kernels: Kernels = NATIVE_KERNELS,
) -> DataFrame:
    """Return `doc_id`, `line_no` (0-based) and `is_exact` for each line that duplicates an earlier one.

    Text is split on line feeds, and lines are ordered by (`doc_id`, `line_no`). Blank lines are never
    duplicates, and rows with a null text or id are skipped. Rows with the same id are treated as one
    document, with their lines grouped by line number. Other columns are ignored, and empty input gives
    an empty result. Line length is unlimited; the cost of verifying a pair depends on the span between
    its first and last difference.
    """
    split_docs = docs.select("doc_id", split("text", "\n").alias("lines")).where(
        col("doc_id").isNotNull()
    )
    with ScratchScope(docs.sparkSession) as scratch:
        exact_dupes = scratch.store(_find_exact_duplicates(split_docs, scratch)).rows
        remaining = _exclude_lines(split_docs, exact_dupes).select(
            "doc_id", "lines", explode_outer("kept").alias("line_no")
        )
        lines = remaining.select(*_LINE_KEY, col("lines")[col("line_no")].alias("line"))
        near_dupes = find_near_duplicate_lines(
            lines.where(_has_content(col("line"))), tolerance, scratch, kernels
        )
        flagged = exact_dupes.withColumn("is_exact", lit(True)), near_dupes.withColumn(
            "is_exact", lit(False)
        )
        return store(DataFrame.unionByName(*flagged)).rows


def drop_duplicate_lines(
    docs: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    kernels: Kernels = NATIVE_KERNELS,
) -> DataFrame:
    """Remove the lines found by `find_duplicate_lines` from `text` and add their count as `lines_removed`.

    All rows and other columns are preserved, except that an existing `lines_removed` is overwritten.
    Null text stays null, and a text whose lines are all removed becomes an empty string.
    """
    split_docs = docs.select(
        "doc_id", split("text", "\n").alias("lines"), struct("*").alias("row")
    )
    deduplicated = _exclude_lines(
        split_docs, find_duplicate_lines(docs, tolerance, kernels)
    )
    text = array_join(transform("kept", lambda line_no: col("lines")[line_no]), "\n")
    removed_count = coalesce(array_size("lines") - array_size("kept"), lit(0)).cast(
        "long"
    )
    return deduplicated.select(
        col("row")
        .withField("text", text)
        .withField("lines_removed", removed_count)
        .alias("row")
    ).select("row.*")


def _has_content(line: Column) -> Column:
    """Check that a line is not blank. Most lines start with a character above ASCII space and skip the regex."""
    return (line >= "!") | line.rlike(r"\S")


def _exclude_lines(split_docs: DataFrame, excluded_lines: DataFrame) -> DataFrame:
    """Add a `kept` column with the indices of the `lines` that are not in `excluded_lines`."""
    excluded_by_doc = excluded_lines.groupBy("doc_id").agg(
        collect_set("line_no").alias("gone")
    )
    line_numbers = sequence(lit(0), array_size("lines") - 1)
    remaining = when(col("gone").isNull(), line_numbers).otherwise(
        array_except(line_numbers, "gone")
    )
    return (
        split_docs.join(with_join_hint(store(excluded_by_doc)), "doc_id", "left")
        .withColumn("kept", remaining)
        .drop("gone")
    )


def _find_exact_duplicates(split_docs: DataFrame, scratch: ScratchScope) -> DataFrame:
    line = col("line")
    # Use an outer explode: for an inner one, Spark infers a non-empty filter that splits each text twice more.
    lines = split_docs.select(
        "doc_id", posexplode_outer("lines").alias("line_no", "line")
    )
    # A 96-bit fingerprint makes collisions unlikely even across a trillion lines.
    hashes = xxhash64(line).alias("high"), F.hash(line).alias("low")
    fingerprints = scratch.store(
        lines.where(_has_content(line)).select(*_LINE_KEY, *hashes)
    ).rows
    groups = fingerprints.groupBy("high", "low").agg(
        F.min(struct(*_LINE_KEY)).alias("first"), count_rows().alias("rows")
    )
    first_occurrences = scratch.store(
        groups.where(col("rows") > 1).select(
            "high",
            "low",
            *(col("first")[name].alias(f"first_{name}") for name in _LINE_KEY),
        )
    )
    is_duplicate = (col("doc_id") != col("first_doc_id")) | (
        col("line_no") != col("first_line_no")
    )
    return (
        lookup_join(fingerprints, first_occurrences, ["high", "low"])
        .where(is_duplicate)
        .select(*_LINE_KEY)
    )
