"""Verify candidate document pairs in tiles, so each text is shuffled once per tile instead of once per pair.

Paired documents are assigned to the same or adjacent blocks, each bounded in bytes.
A tile contains the candidate pairs between two blocks and the texts needed to verify them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, product
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    octet_length,
    shiftleft,
)

from tidemark import tuning
from tidemark.functions.columns import trunc_div
from tidemark.llm.components import symmetrize_edges
from tidemark.llm.ordering import with_exclusive_prefix_sum
from tidemark.llm.set_signatures import SimilarityConfig
from tidemark.llm.tasks import map_stream
from tidemark.operators.joins import lookup_join, with_join_hint
from tidemark.storage.scratch import Materialized, store

_BLOCK_BYTES = 1024 * 1024


def verify_pairs(
    pairs: Materialized,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Materialize and return the `pairs` (`a`, `b`) whose `texts` (`id`, `text`) meet the similarity threshold.

    Pairs are prefiltered on their sorted shingle hashes, and only those that pass are checked on exact shingles.
    """

    def verify_partition(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        get_shingles = lru_cache(maxsize=16)(similarity.shingles)

        def is_match(left: tuple, right: tuple) -> bool:
            (left_text, left_hashes), (right_text, right_hashes) = left, right
            overlap = int(
                (
                    left_hashes.take(
                        left_hashes.searchsorted(right_hashes), mode="clip"
                    )
                    == right_hashes
                ).sum()
            )
            passes_prefilter = 100 * overlap >= similarity.percent * (
                len(left_hashes) + len(right_hashes) - overlap
            )
            return passes_prefilter and similarity.holds(
                get_shingles(left_text), get_shingles(right_text)
            )

        for _, tile in groupby(rows, itemgetter(0)):
            docs_by_id = defaultdict(list)
            for _, a, b, text in tile:
                if b is not None:
                    if any(
                        is_match(*pair)
                        for pair in product(docs_by_id[a], docs_by_id[b])
                    ):
                        yield a, b
                elif len(hashes := similarity.hashes(text)):
                    docs_by_id[a].append((text, hashes))

    spark = texts.sparkSession
    num_partitions = min(tuning.partitions(spark), pairs.count // 100 + 1)
    tiles = (
        build_tile_rows(pairs, texts, block_bytes)
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "b", "a")
    )
    return store(map_stream(tiles, verify_partition, "a long, b long")).rows


def build_tile_rows(
    pairs: Materialized, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Build the rows of each `tile`: one per pair (`a`, `b`), and one per document id `a` with its `text`."""
    min_neighbors = store(
        symmetrize_edges(pairs.rows)
        .groupBy(col("a").alias("id"))
        .agg(F.min(least("a", "b")).alias("kin"))
    )
    candidate_texts = store(
        texts.join(with_join_hint(min_neighbors), "id").withColumn(
            "bytes", octet_length("text")
        )
    )
    sizes = candidate_texts.rows.groupBy("kin", "id").agg(F.max("bytes").alias("bytes"))
    with_offsets = with_exclusive_prefix_sum(
        sizes, [], ["kin", "id"], col("bytes"), "before", min_neighbors.count
    )
    blocks = store(
        with_offsets.select("id", trunc_div(col("before"), block_bytes).alias("block"))
    )

    pairs_with_blocks = lookup_join(
        lookup_join(pairs.rows, blocks.renamed("a", "one"), ["a"]),
        blocks.renamed("b", "other"),
        ["b"],
    )
    tile_id = shiftleft(least("one", "other"), 32) + greatest("one", "other")
    tile_pairs = store(pairs_with_blocks.select(tile_id.alias("tile"), "a", "b")).rows
    tile_doc_ids = store(
        tile_pairs.select("tile", explode(array("a", "b")).alias("id")).distinct()
    )
    tile_texts = candidate_texts.rows.join(with_join_hint(tile_doc_ids), "id").select(
        "tile", col("id").alias("a"), "text"
    )
    if candidate_texts.count > min_neighbors.count:
        tile_texts = tile_texts.distinct()
    return tile_pairs.unionByName(tile_texts, allowMissingColumns=True)
