"""Score documents with a probabilistic suffix tree (a variable-order Markov language model).

Each node is a context, and its parent is the same context without the first word. A frequent context
becomes a node if its next-token distribution diverges from its parent's, or if it is an ancestor of such
a node. A token's probability comes from the longest suffix of the preceding text that is a node.

The root uses add-one smoothing. Every other node assigns a discounted probability to each frequent next
token and backs off to its parent for the remaining probability mass. Moving from a parent to its child
therefore multiplies a probability by factors that each depend on a single n-gram, and a document's score
is its root score plus the weights of its n-grams. This lets the tree be a table and scoring be a join.

See Ron, Singer and Tishby, "The power of amnesia".
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    ln,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from tidemark import tuning
from tidemark.functions.columns import count_rows, ceil_div
from tidemark.llm.packs import get_bucket_ids, pack_records, unpack_column
from tidemark.llm.sieve import BloomFilter, might_contain
from tidemark.llm.tasks import slice_batches
from tidemark.llm.word_grams import NGrams, ngram_keys
from tidemark.operators.joins import lookup_join
from tidemark.storage.scratch import Materialized, ScratchScope, collect_stats, store

# Values summed per document for each n-gram occurrence: known-token flag, log count and tree weight.
_SUM_COLUMNS = ("known", "log_count", "weight")
_SUM_SCHEMA = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
# `known` is equivalent to `log_count > 0`, so it does not need to be shuffled or broadcast.
_VALUE_COLUMNS = ("log_count", "weight")
_ENTRY_BYTES = 8 * (1 + len(_VALUE_COLUMNS))
_BINS_PER_DOUBLING = 8

# Per-task memory limits: buffered n-grams, and the tree entries they are looked up in.
_MAX_NGRAMS_PER_BATCH = 1_000_000
_ENTRIES_PER_BUCKET = 400_000

# Hot contexts are salted into splits sized so that this many fit in a task. Tasks get a list of the hottest.
_SPLITS_PER_TASK = 32
_LISTED_CONTEXTS = 100_000

# The two largest shuffles (all bigrams and all rare n-grams) each run in two passes,
# which halves their peak disk usage.
_COUNT_PASSES = 2


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Training settings. Contexts have up to `depth` tokens and occur at least `min_context` times.

    A token that follows a context at least `min_symbol` times gets its own probability, based on its
    count minus `discount`. A context seen n times, with k such tokens, passes the divergence test if
    2 n KL(context, parent) > `divergence` k ln(n).
    """

    depth: int = 3
    min_context: int = 64
    min_symbol: int = 8
    discount: float = 0.75
    divergence: float = 1.0

    def __post_init__(self):
        if (
            self.depth < 1
            or not 1 <= self.min_symbol <= self.min_context
            or not 0 < self.discount < 1
        ):
            raise ValueError(
                "depth and counts start at 1, contexts need no fewer, and the discount is a part of 1"
            )


@dataclass(frozen=True)
class SuffixTree:
    """A trained model, backed by materialized tables that grow with the corpus.

    `nodes` has one row per context: `key`, `parent`, `length`, `count`, `divergence` and `backoff`.
    `grams` has one row per n-gram that contributes to a score, including every training token.
    `tokens` and `vocabulary` are the total and distinct token counts at the root.
    """

    nodes: DataFrame
    grams: Materialized
    tokens: int
    vocabulary: int
    depth: int


def train_suffix_tree(
    docs: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTree:
    """Train a suffix tree on the entire `text` column, with one pass per n-gram length.

    Counts are exact, with n-grams identified by 64-bit hashes. Null text is treated as empty (a single
    end token). Duplicate rows all count, and other columns are ignored. Empty input gives a root-only tree.
    """
    texts = docs.select(coalesce("text", lit("")).alias("text"))
    with ScratchScope(docs.sparkSession) as scratch:
        words = scratch.store_summary(_word_counts(texts), tokens=F.sum("count"))
        num_tokens = words.measures["tokens"] or 0
        frequent = [scratch.store(words.rows.where(col("count") >= config.min_symbol))]
        is_context = F.max("count") >= config.min_context
        for length in range(2, config.depth + 2):
            bloom_filter = _broadcast_bloom_filter(
                BloomFilter.of(
                    frequent[-1].rows, frequent[-1].count, scratch, is_context
                )
            )
            num_passes = _COUNT_PASSES if length == 2 else 1
            partitioner = _NGramPartitioner.of(
                frequent[-1].rows, _buckets_for(num_tokens // num_passes, texts)
            )
            packs = (
                _pack_partial_counts(
                    texts, length, bloom_filter, partitioner, pass_id, num_passes
                )
                for pass_id in range(num_passes)
            )
            parts = [
                scratch.store_summary(_frequent_grams(part, length, config.min_symbol))
                for part in packs
            ]
            frequent.append(
                collect_stats(reduce(DataFrame.union, (part.rows for part in parts)))
            )
            bloom_filter.destroy()

        grams = reduce(DataFrame.unionByName, (level.rows for level in frequent))
        symbols = _compute_symbol_probabilities(
            grams, num_tokens + words.count + 1, config, scratch
        )
        nodes = store(
            _prune_contexts(
                scratch.store(_score_candidate_contexts(symbols)).rows, config
            )
        )
        weights = scratch.store_summary(
            _compute_ngram_weights(words.rows, symbols, nodes)
        )
        return SuffixTree(
            nodes.rows, store(weights.rows), num_tokens, words.count, config.depth
        )


def score_documents(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each (`doc_id`, `text`) row.

    The scores are the text's log10 probability under the root alone and under the full tree. `n_known`
    counts tokens seen in training; out-of-vocabulary tokens share one pseudocount. Null text is treated as
    empty. Rows with duplicate or null ids are scored independently. Other columns are ignored, and empty
    input gives empty output. Time and memory are linear in text length.

    The most frequent n-grams, up to the broadcast limit, are summed map-side. The rest are shuffled to
    the tree's buckets if they pass the Bloom filter. The bucket count is sized for the training corpus,
    so for a similar corpus each non-broadcast entry is shuffled once.
    """
    with ScratchScope(docs.sparkSession) as scratch:
        bloom_filter = _broadcast_bloom_filter(
            BloomFilter.of(tree.grams.rows, tree.grams.count, scratch)
        )
        top_grams, rare_grams, rare_occurrences = _broadcast_top_ngrams(tree.grams)
        min_buckets = (
            tree.grams.count // min(_ENTRIES_PER_BUCKET, _ngram_batch_size(docs)) + 1
        )
        buckets = max(min_buckets, _buckets_for(rare_occurrences, docs))
        map_output = _score_map_side(docs, tree.depth, bloom_filter, top_grams, buckets)
        map_output = scratch.store(map_output, rare=F.sum("records"))
        # Each executor keeps a file per broadcast, and the materialized output no longer depends on these.
        bloom_filter.destroy()
        top_grams.destroy()
        doc_sums = map_output.rows.dropna(subset="row").select(
            "row", "doc_id", "n_tokens", *_SUM_COLUMNS
        )
        row_buckets = (map_output.measures["rare"] or 0) // _ngram_batch_size(docs) + 1
        passes = (
            map_output.rows.where(col("bucket") % _COUNT_PASSES == pass_id)
            for pass_id in range(min(_COUNT_PASSES, buckets))
        )
        partial_sums = [
            scratch.store_summary(_look_up(packs, rare_grams, buckets, row_buckets))
            for packs in passes
        ]
        rare_sums = _aggregate_partial_sums(
            reduce(DataFrame.union, (part.rows for part in partial_sums))
        )
        known, log_count, weight = (
            col(name) + coalesce(f"more_{name}", lit(0.0)) for name in _SUM_COLUMNS
        )
        base_score = log_count - col("n_tokens") * math.log10(
            tree.tokens + tree.vocabulary + 1
        )
        scored = doc_sums.join(rare_sums.hint("merge"), "row", "left").select(
            "doc_id",
            "n_tokens",
            known.cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + weight).alias("score"),
        )
        return store(scored).rows


def _broadcast_bloom_filter(bloom_filter: BloomFilter) -> Broadcast:
    return bloom_filter.pages.sparkSession.sparkContext.broadcast(bloom_filter.words())


def _ngram_batch_size(rows: DataFrame) -> int:
    return min(_MAX_NGRAMS_PER_BATCH, 40 * tuning.task_rows(rows.sparkSession))


def _buckets_for(grams: int, rows: DataFrame) -> int:
    """Return a bucket count that keeps buckets half full on average, leaving headroom for skew."""
    return 2 * grams // _ngram_batch_size(rows) + 1


@dataclass(frozen=True)
class _NGramPartitioner:
    """Assigns each n-gram to the bucket in which it is counted.

    N-grams with the same context are co-located, so the context column compresses well at any bucket
    count. Hot contexts are salted by suffix into a number of splits (`pieces`) proportional to their count.
    """

    buckets: int
    pieces: pd.Series
    pieces_if_unlisted: int

    @classmethod
    def of(cls, contexts: DataFrame, buckets: int) -> _NGramPartitioner:
        num_splits = ceil_div(
            col("count") * _SPLITS_PER_TASK, _ngram_batch_size(contexts)
        )
        hot_contexts = contexts.select("key", num_splits.alias("pieces")).where(
            col("pieces") > 1
        )
        top_contexts = (
            hot_contexts.orderBy(desc("pieces")).limit(_LISTED_CONTEXTS).toArrow()
        )
        split_counts = pd.Series(
            top_contexts["pieces"].to_numpy(), top_contexts["key"].to_numpy()
        )
        return cls(
            buckets,
            split_counts,
            split_counts.min() if len(split_counts) == _LISTED_CONTEXTS else 1,
        )

    def find(self, contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        split_counts = self.pieces.reindex(
            contexts, fill_value=self.pieces_if_unlisted
        ).to_numpy()
        return get_bucket_ids(
            ngram_keys(contexts, suffixes % split_counts), self.buckets
        )


def _aggregate_counts(
    counts: np.ndarray | None = None, **columns: np.ndarray
) -> list[np.ndarray]:
    """Group by `columns` and return the key arrays followed by the summed `counts` (1 per row by default)."""
    table = pa.table(columns if counts is None else {**columns, "count": counts})
    aggregation = ([], "count_all") if counts is None else ("count", "sum")
    return [
        values.to_numpy()
        for values in table.group_by(list(columns), use_threads=False).aggregate(
            [aggregation]
        )
    ]


def _word_counts(texts: DataFrame) -> DataFrame:
    """Count unigrams, returning the same columns as `_frequent_grams`."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            grams = NGrams(batch["text"])
            yield pa.record_batch(
                _aggregate_counts(key=grams.keys[grams.places]), ["key", "count"]
            )

    counts = (
        texts.mapInArrow(count_tokens, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    null_key = lit(None).cast("long")
    return counts.withColumns(
        {"context": null_key, "suffix": null_key, "length": lit(1)}
    )


def _pack_partial_counts(
    texts: DataFrame,
    length: int,
    shorter: Broadcast,
    partitioner: _NGramPartitioner,
    pass_id: int,
    num_passes: int,
) -> DataFrame:
    """Compute map-side partial counts for n-grams of the given `length`, packed by bucket.

    `shorter` is a Bloom filter of the frequent (n-1)-grams, with contexts marked. An n-gram cannot be more
    frequent than its context or its suffix, so it is counted only if both pass the filter.
    A task emits each n-gram at most once per batch regardless of frequency, which keeps buckets balanced.
    Contexts are split across `num_passes`, and only those assigned to `pass_id` are counted.
    """
    batch_size = _ngram_batch_size(texts)

    def extract_context_suffix_pairs(batch: pa.RecordBatch) -> np.ndarray:
        grams = NGrams(batch["text"])
        while grams.length < length - 1:
            grams.extend()
        grams.keep_extensible()
        if num_passes > 1:
            grams.keep(
                get_bucket_ids(grams.keys[grams.places - 1], num_passes) == pass_id
            )
        grams.keep(
            might_contain(shorter.value, grams.keys[grams.places - 1], marked=True)
        )
        grams.keep(might_contain(shorter.value, grams.keys[grams.places]))
        return grams.keys[np.stack([grams.places - 1, grams.places])]

    def flush(buffer: list[np.ndarray]) -> list[pa.RecordBatch]:
        contexts, suffixes = np.hstack(buffer)
        buffer.clear()
        contexts, suffixes, counts = _aggregate_counts(
            context=contexts, suffix=suffixes
        )
        bucket_ids = partitioner.find(contexts, suffixes)
        return pack_records(
            bucket_ids, contexts, contexts=contexts, suffixes=suffixes, counts=counts
        ).to_batches()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches):
            buffer.append(extract_context_suffix_pairs(batch))
            if sum(part.shape[1] for part in buffer) >= batch_size:
                yield from flush(buffer)
        if buffer:
            yield from flush(buffer)

    return texts.mapInArrow(
        count_ngrams,
        "bucket long, records long, contexts binary, suffixes binary, counts binary",
    )


def _frequent_grams(packs: DataFrame, length: int, min_count: int) -> DataFrame:
    """Merge each bucket's partial counts and keep the n-grams that occur at least `min_count` times."""
    column_names = ("key", "count", "context", "suffix")

    def merge_counts(bucket: pa.Table) -> pa.Table:
        counts, contexts, suffixes = (
            unpack_column(bucket, name) for name in ("counts", "contexts", "suffixes")
        )
        aggregated = np.stack(
            _aggregate_counts(counts, context=contexts, suffix=suffixes)
        )
        contexts, suffixes, counts = np.ascontiguousarray(
            aggregated[:, aggregated[-1] >= min_count]
        )
        return pa.table(
            [ngram_keys(contexts, suffixes), counts, contexts, suffixes], column_names
        )

    frequent = packs.groupBy("bucket").applyInArrow(
        merge_counts, ", ".join(f"{name} long" for name in column_names)
    )
    return frequent.withColumn("length", lit(length))


def _compute_symbol_probabilities(
    grams: DataFrame, root_total: int, config: SuffixTreeConfig, scratch: ScratchScope
) -> DataFrame:
    """Compute each frequent next token's probability under its context (`share`) and parent (`parent_share`)."""
    contexts = grams.where(col("count") >= config.min_context).select(
        col("key").alias("context"),
        col("suffix").alias("parent"),
        col("count").alias("total"),
    )
    prob = (col("count") - config.discount) / col("total")
    higher_order_grams = grams.where(col("length") > 1)
    with_context = lookup_join(higher_order_grams, scratch.store(contexts), ["context"])
    symbols = scratch.store_summary(with_context.withColumn("share", prob)).rows
    root_probs = grams.where(col("length") == 1).select(
        "key", (col("count") + 1) / root_total
    )
    parent_probs = (
        symbols.select("key", "share").union(root_probs).toDF("suffix", "parent_share")
    )
    return scratch.store_summary(
        lookup_join(symbols, scratch.store(parent_probs), ["suffix"])
    ).rows


def _score_candidate_contexts(symbols: DataFrame) -> DataFrame:
    """Compute each frequent context's KL `divergence` from its parent and its `backoff` for infrequent tokens."""
    prob = col("share")
    parent_prob = col("parent_share")
    remaining_mass = 1 - F.sum(prob)
    backoff = remaining_mass / (1 - F.sum(parent_prob))
    return symbols.groupBy(
        col("context").alias("key"), "parent", (col("length") - 1).alias("length")
    ).agg(
        F.max("total").alias("count"),
        count_rows().alias("symbols"),
        (F.sum(prob * ln(prob / parent_prob)) + remaining_mass * ln(backoff)).alias(
            "divergence"
        ),
        backoff.alias("backoff"),
    )


def _prune_contexts(candidates: DataFrame, config: SuffixTreeConfig) -> DataFrame:
    """Keep the candidates that pass the divergence test, along with their ancestors."""
    test_statistic = 2 * col("count") * col("divergence")
    nodes = candidates.where(
        test_statistic > config.divergence * col("symbols") * ln("count")
    )
    for _ in range(config.depth - 1):
        required_keys = nodes.select(
            explode(array("key", "parent")).alias("needed")
        ).distinct()
        nodes = candidates.join(
            required_keys.hint("merge"), col("key") == col("needed"), "left_semi"
        )
    return nodes


def _compute_ngram_weights(
    words: DataFrame, symbols: DataFrame, nodes: Materialized
) -> DataFrame:
    """Compute each n-gram's additive contribution to a document's score.

    A node's backoff applies wherever its context occurs, so it is divided back out for tokens that have
    their own probability in that context.
    """

    def to_entries(rows: DataFrame, **values: Column) -> DataFrame:
        return rows.select(
            "key",
            "count",
            *(values.get(name, lit(0.0)).alias(name) for name in _SUM_COLUMNS),
        )

    node_symbols = lookup_join(
        symbols,
        nodes.select("key", "backoff").renamed("context", "backoff"),
        ["context"],
    )
    parts = [
        to_entries(words, known=lit(1.0), log_count=log10(col("count") + 1)),
        to_entries(nodes.rows, weight=log10("backoff")),
        to_entries(
            node_symbols,
            weight=log10(col("share") / col("parent_share") / col("backoff")),
        ),
    ]
    sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("key")
        .agg(F.max("count").alias("count"), *sum_exprs)
    )


def _broadcast_top_ngrams(grams: Materialized) -> tuple[Broadcast, DataFrame, int]:
    """Broadcast the keys and values of the most frequent n-grams, up to the broadcast size limit.

    Returns the broadcast, the remaining n-grams, and their total number of occurrences in training.
    """
    spark = grams.rows.sparkSession
    count_bin = floor(log2("count") * _BINS_PER_DOUBLING)
    capacity, cutoff_bin, histogram = (
        tuning.broadcast_bytes(spark) // _ENTRY_BYTES,
        -1,
        [],
    )
    if grams.count > capacity:
        histogram = sorted(
            grams.rows.groupBy(count_bin).agg(count_rows(), F.sum("count")).collect(),
            reverse=True,
        )
        for cutoff_bin, num_entries, _ in histogram:
            if (capacity := capacity - num_entries) < 0:
                break
    table = (
        grams.rows.where(count_bin > cutoff_bin)
        .select("key", *_VALUE_COLUMNS)
        .toArrow()
    )
    return (
        spark.sparkContext.broadcast(
            (table["key"].to_numpy(), _to_value_matrix(table))
        ),
        grams.rows.where(count_bin <= cutoff_bin),
        sum(
            occurrences for bin_id, _, occurrences in histogram if bin_id <= cutoff_bin
        ),
    )


def _score_map_side(
    docs: DataFrame,
    depth: int,
    bloom_filter: Broadcast,
    top_grams: Broadcast,
    buckets: int,
) -> DataFrame:
    """Sum the broadcast n-grams for each document, and pack the remaining n-grams for lookup.

    The output mixes both record types; only the per-document sums have a non-null `row`.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(top_grams.value[0])
        values = top_grams.value[1]
        for batch in slice_batches(batches):
            grams = NGrams(batch["text"])
            keys, text_indices = map(
                np.concatenate, zip(*_walk_suffixes(grams, depth, bloom_filter.value))
            )
            entry_indices = index.get_indexer(keys)
            sums = _sum_by_text(values, entry_indices, text_indices, batch.num_rows)
            doc_sums = pa.table(
                {
                    "row": batch["row"],
                    "doc_id": batch["doc_id"],
                    "n_tokens": grams.sizes,
                    **sums,
                }
            )
            keys = keys[entry_indices < 0]
            row_ids = batch["row"].to_numpy()[text_indices[entry_indices < 0]]
            packs = pack_records(
                get_bucket_ids(keys, buckets), row_ids, keys=keys, rows=row_ids
            )
            yield from pa.concat_tables(
                [doc_sums, packs], promote_options="default"
            ).to_batches()

    texts = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        coalesce("text", lit("")).alias("text"),
    )
    doc_schema = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, {_SUM_SCHEMA}"
    return texts.mapInArrow(
        score_batches,
        f"{doc_schema}, bucket long, records long, keys binary, rows binary",
    )


def _look_up(
    packs: DataFrame, grams: DataFrame, buckets: int, row_buckets: int
) -> DataFrame:
    """Look up packed n-gram keys in `grams` and return packed partial sums per document.

    A bucket with more lookups than fit in one task is salted (`lane`), with its entries replicated per salt.
    """
    salt_counts = store(
        packs.groupBy("bucket").agg(
            ceil_div(F.sum("records"), _ngram_batch_size(packs)).alias("lanes")
        )
    )
    probe_df = lookup_join(
        packs.select("bucket", "keys", "rows"), salt_counts, ["bucket"]
    )
    build_df = lookup_join(
        grams.withColumn("bucket", pmod("key", lit(buckets))), salt_counts, ["bucket"]
    )
    probe_df = probe_df.select(
        "bucket", pmod(xxhash64("rows"), "lanes").alias("lane"), "keys", "rows"
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    build_df = build_df.select(
        col("bucket").alias("home"), all_salts, "key", *_VALUE_COLUMNS
    )

    def probe_bucket(probes: pa.Table, bucket: pa.Table) -> pa.Table:
        entry_indices = pd.Index(bucket["key"].to_numpy()).get_indexer(
            unpack_column(probes, "keys")
        )
        text_indices, row_ids = pd.factorize(unpack_column(probes, "rows"))
        sums = _sum_by_text(
            _to_value_matrix(bucket), entry_indices, text_indices, len(row_ids)
        )
        return pack_records(
            get_bucket_ids(ngram_keys(row_ids, row_ids), row_buckets),
            row_ids,
            rows=row_ids,
            **sums,
        )

    cogrouped = probe_df.groupBy("bucket", "lane").cogroup(
        build_df.groupBy("home", "lane")
    )
    packed_schema = ", ".join(f"{name} binary" for name in ("rows", *_SUM_COLUMNS))
    return cogrouped.applyInArrow(
        probe_bucket, f"bucket long, records long, {packed_schema}"
    )


def _aggregate_partial_sums(packs: DataFrame) -> DataFrame:
    """Total the partial sums for each document `row`, in columns prefixed with `more_`."""

    def merge_sums(bucket: pa.Table) -> pa.Table:
        text_indices, row_ids = pd.factorize(unpack_column(bucket, "rows"))
        sums = {
            f"more_{name}": np.bincount(
                text_indices, unpack_column(bucket, name).view(float)
            )
            for name in _SUM_COLUMNS
        }
        return pa.table({"row": row_ids, **sums})

    totals_schema = ", ".join(f"more_{name} double" for name in _SUM_COLUMNS)
    return packs.groupBy("bucket").applyInArrow(
        merge_sums, f"row long, {totals_schema}"
    )


def _to_value_matrix(entries: pa.Table) -> np.ndarray:
    return np.column_stack([entries[name].to_numpy() for name in _VALUE_COLUMNS])


def _sum_by_text(
    values: np.ndarray, entry_indices: np.ndarray, text_indices: np.ndarray, size: int
) -> dict[str, np.ndarray]:
    """Sum the `values` of the matched entries for each of `size` texts. Entry index -1 means no match."""
    (log_count, weight), text_indices = (
        values.take(entry_indices[entry_indices >= 0], axis=0).T,
        text_indices[entry_indices >= 0],
    )
    columns = zip(_SUM_COLUMNS, (log_count > 0, log_count, weight))
    return {
        name: np.bincount(text_indices, value, size).astype(float)
        for name, value in columns
    }


def _walk_suffixes(
    grams: NGrams, depth: int, bloom_filter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Extend the suffix at each token while it passes the Bloom filter, yielding keys and text indices."""
    while True:
        grams.keep(might_contain(bloom_filter, grams.keys[grams.places]))
        yield grams.keys[grams.places], grams.rows[grams.places]
        if grams.length > depth:
            return
        grams.extend()
