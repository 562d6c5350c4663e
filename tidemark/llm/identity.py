"""Join decisions computed on a narrow projection back to their source rows.

Ids may be duplicated or null, so the join key is `doc_id` plus a hash of the row's content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, xxhash64

from tidemark.functions.columns import count_rows
from tidemark.operators.joins import with_join_hint
from tidemark.storage.scratch import store


def content_hash() -> Column:
    """Return a hash of `text` and all other columns, aliased as `content`."""
    return xxhash64("text", to_json(struct("*").dropFields("text"))).alias("content")


def join_source_rows(decisions: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace each decision's `doc_id` and `content` with the matching row of `docs`, as a `row` struct.

    Identical source rows are deduplicated, so each decision produces one row.
    """
    # Wrapping the join key in a struct makes the join null-safe.
    keyed_decisions = decisions.withColumn("key", struct("doc_id", "content")).drop(
        "doc_id", "content"
    )
    source_rows = docs.select(
        struct("doc_id", content_hash()).alias("key"), struct("*").alias("row")
    )
    if (
        not docs.groupBy("doc_id")
        .agg(count_rows().alias("rows"))
        .where(col("rows") > 1)
        .isEmpty()
    ):
        source_rows = source_rows.dropDuplicates(["key"])
    return source_rows.join(with_join_hint(store(keyed_decisions)), "key").drop("key")
