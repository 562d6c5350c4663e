"""Cluster near-duplicate documents with an exact, partition-based Jaccard self-join on word shingles.

1. Deduplicate documents with identical shingle sets.
2. Index each set's signatures (see `set_signatures`) in its size band, and count the length of each
   signature's posting list.
3. Prune the most expensive probe units, since a set has more than the pigeonhole principle requires.
   This keeps empty segments and common boilerplate from causing an all-pairs comparison.
4. Verify each probe against only the smallest id in its posting list first. This clusters near
   duplicates in linear time, and only pairs still in different components are checked afterwards.

See Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins".
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tidemark import tuning
from tidemark.functions.columns import count_rows
from tidemark.llm import set_signatures
from tidemark.llm.components import connected_components
from tidemark.llm.pair_tiles import verify_pairs
from tidemark.llm.set_signatures import (
    DELETION,
    FLAG_BITS,
    PARITY_WORDS,
    VISITING,
    WIDE,
    SizeBands,
    SimilarityConfig,
)
from tidemark.llm.tasks import map_rows, map_stream
from tidemark.operators.joins import lookup_join, with_join_hint, tiled_join
from tidemark.storage.scratch import Materialized, store

# Expected number of occurrences in the hot-key sample for a key with enough rows to fill a task.
_HOT_KEY_SAMPLE_HITS = 100


def similar_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs` (`doc_id`, `text`).

    Text is tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. `component_id` is the smallest id in the document's connected component.
    Null or blank text has no shingles and no edges, and a row with a null id has a null component.
    Rows with the same id are treated as one document with the union of their edges. Other columns
    are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), col("text").cast("binary").alias("text")
    )
    profiles = store(
        map_rows(
            texts,
            lambda doc_id, text: [
                (doc_id, *set_signatures.compute_set_profile(config.hashes(text)))
            ],
            "id long, size long, fingerprint binary, parity array<long>",
        ),
        shingles=F.sum("size"),
    )
    valid_profiles = profiles.rows.where(col("id").isNotNull() & (col("size") > 0))
    duplicates = _find_exact_duplicates(valid_profiles)
    unique_texts = texts.where(col("id").isNotNull()).join(
        with_join_hint(duplicates.select("id")), "id", "left_anti"
    )
    edges = _build_similarity_edges(unique_texts, texts, profiles, config)
    duplicate_edges = duplicates.rows.select(
        col("id").alias("a"), col("original").alias("b")
    )
    components = connected_components(edges.unionByName(duplicate_edges)).renamed(
        "id", "component"
    )
    return profiles.rows.join(with_join_hint(components), "id", "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows of `docs` whose id is null or the smallest in their component, preserving all columns."""
    duplicates = similar_groups(docs, config).where(
        col("doc_id") != col("component_id")
    )
    return docs.join(
        with_join_hint(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])


def _find_exact_duplicates(profiles: DataFrame) -> Materialized:
    """Return the ids whose rows all duplicate a shingle set of the same smaller id, given as `original`."""
    id_ranges = profiles.groupBy("fingerprint").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    duplicate_sets = store(id_ranges.where(col("original") != col("last")).drop("last"))
    with_original = lookup_join(
        profiles.select("id", "fingerprint"), duplicate_sets, ["fingerprint"], "left"
    )
    original_id = coalesce("original", "id")
    per_id = with_original.groupBy("id").agg(
        F.min(original_id).alias("original"), F.max(original_id).alias("other")
    )
    is_duplicate = (col("original") == col("other")) & (col("original") < col("id"))
    return store(per_id.where(is_duplicate).drop("other"))


def _build_similarity_edges(
    unique_texts: DataFrame,
    texts: DataFrame,
    profiles: Materialized,
    config: SimilarityConfig,
) -> DataFrame:
    """Return verified edges (`a`, `b`) that give the same components as a full self-join of `unique_texts`."""
    postings = store(
        _build_posting_lists(_find_shared_signatures(unique_texts, profiles, config))
    ).rows
    hubs = store(
        postings.where(~col("probes")).groupBy("list").agg(F.min("id").alias("hub"))
    )
    hub_probes = lookup_join(postings.where("probes"), hubs, ["list"]).where(
        col("id") != col("hub")
    )
    hub_pairs = store(_pairs(hub_probes, "id", "hub"))
    edges = verify_pairs(hub_pairs, texts, config)
    components = connected_components(edges).renamed("id", "group")
    labelled = postings.join(with_join_hint(components), "id", "left").withColumn(
        "group", coalesce("group", "id")
    )
    cross_group_pairs = _cross_group_candidate_pairs(labelled, profiles, config)
    unverified_pairs = store(
        cross_group_pairs.join(with_join_hint(hub_pairs), ["a", "b"], "left_anti")
    )
    return (
        edges.unionByName(verify_pairs(unverified_pairs, texts, config))
        if unverified_pairs.count
        else edges
    )


def _build_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def generate_signatures(rows):
        bands = SizeBands(config)
        for doc_id, text in rows:
            if size := len(hashes := config.hashes(text)):
                for spare_units, keys, tags in bands.signatures(hashes):
                    yield doc_id, size, spare_units, keys, tags

    signatures = map_stream(
        texts,
        generate_signatures,
        "id long, size int, spare int, keys array<long>, tags array<int>",
    )
    exploded = signatures.select(
        "id", "size", "spare", "tags", posexplode("keys").alias("place", "key")
    )
    return exploded.select(
        "id", "size", "spare", col("tags")[col("place")].alias("tag"), "key"
    )


def _find_shared_signatures(
    texts: DataFrame, profiles: Materialized, config: SimilarityConfig
) -> DataFrame:
    """Return signatures that occur more than once, with per-key counts of indexed `subsets` and `deletions`.

    Hot keys that would overload a task are detected by sampling and salted. Their counts are then
    estimates, which can change the probe allocation but never the result.
    """
    spark = texts.sparkSession
    signatures = _build_signatures(texts, config)
    rows_per_task = max(
        tuning.task_rows(spark),
        (profiles.measures["shingles"] or 0) // (2 * tuning.partitions(spark)),
    )
    estimate, partition_keys = lit(None).cast("long"), ["key"]
    if profiles.count > rows_per_task:
        stride = max(1, rows_per_task // _HOT_KEY_SAMPLE_HITS)
        sample = _build_signatures(
            texts.where(pmod(xxhash64("id"), lit(stride)) == 0), config
        )
        key_counts = sample.groupBy("key").agg(
            (count_rows() * stride).alias("estimate")
        )
        signatures = signatures.join(
            with_join_hint(key_counts.where(col("estimate") > rows_per_task)),
            "key",
            "left",
        )
        estimate = col("estimate")
        partition_keys.append(when(estimate.isNotNull(), col("id")))

    def count_per_key(condition: Column) -> Column:
        return coalesce(
            estimate, count_if(condition).over(Window.partitionBy(*partition_keys))
        )

    kind = col("tag").bitwiseAND(VISITING | DELETION)
    counts = {
        "all": count_per_key(lit(True)),
        "subsets": count_per_key(kind == 0),
        "deletions": count_per_key(kind == DELETION),
    }
    return signatures.withColumns(counts).where(col("all") > 1)


def _build_posting_lists(signatures: DataFrame) -> DataFrame:
    """Return the entries of each posting `list`: all indexed signatures, plus the `probes` left after pruning.

    A segment's first unit probes the list of matching subsets. Its second unit also probes the list of
    deletions that match the subset, and looks up the subset's own deletions in the subset lists.
    """
    is_probe_only, is_deletion, is_wide = (
        col("tag").bitwiseAND(flag) != 0 for flag in (VISITING, DELETION, WIDE)
    )
    subset_list = col("key")
    deletion_list = bitwise_not("key")

    def build_entry(
        condition: Column, unit: Column | int, list_key: Column, cost: Column | int
    ) -> Column:
        return when(
            condition,
            struct(
                lit(unit).alias("unit"), list_key.alias("list"), lit(cost).alias("cost")
            ),
        )

    other_subset_count = col("subsets") - (~is_probe_only & ~is_deletion).cast("int")
    entries = array(
        build_entry(
            ~is_probe_only,
            0,
            when(is_deletion, deletion_list).otherwise(subset_list),
            0,
        ),
        build_entry(
            lit(True),
            when(is_deletion, 2).otherwise(1),
            subset_list,
            other_subset_count,
        ),
        build_entry(is_wide & ~is_deletion, 2, deletion_list, col("deletions")),
    )
    segment = shiftright("tag", FLAG_BITS).alias("segment")
    units = signatures.select(
        "id", "size", "spare", is_probe_only.alias("visiting"), segment, inline(entries)
    )
    search_keys = ["id", "size", "visiting"]
    # Costs are cumulative, so a segment's second unit is always pruned before its first.
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy(*search_keys, "segment").orderBy("unit")
    )
    rank_window = Window.partitionBy(*search_keys).orderBy(
        desc("price"), desc("unit"), "segment"
    )
    ranked = (
        units.where(col("unit").isNotNull())
        .repartition("id")
        .withColumn("price", cumulative_cost)
        .withColumn("rank", dense_rank().over(rank_window))
    )
    is_probe = col("unit") > 0
    postings = ranked.where(
        ~is_probe | ((col("rank") > col("spare")) & (col("cost") > 0))
    )
    return postings.select("list", "id", "size", is_probe.alias("probes"))


def _cross_group_candidate_pairs(
    postings: DataFrame, profiles: Materialized, config: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs that span different groups. A posting list's largest group is never self-joined."""
    group_stats = postings.groupBy("list", "group").agg(
        count_rows().alias("rows"), F.max("probes").alias("probed")
    )
    list_stats = group_stats.groupBy("list").agg(
        max_by("group", "rows").alias("main"),
        (F.max("probed") & (count_rows() > 1)).alias("is_open"),
    )
    unresolved_postings = lookup_join(
        postings, store(list_stats.where("is_open").drop("is_open")), ["list"]
    )
    parities = profiles.rows.select("id", "size", "parity")
    entries = store(
        unresolved_postings.join(parities.hint("merge"), ["id", "size"])
    ).rows

    def join_side_cols(name: str, is_probe: Column) -> list[Column]:
        return [
            col("list"),
            is_probe.alias("probes"),
            struct("size", "id", "group", "parity").alias(name),
        ]

    minority_entries = entries.where(col("group") != col("main")).select(
        *join_side_cols("y", ~col("probes"))
    )
    x, y = col("x"), col("y")
    parity_distance = functools.reduce(
        operator.add,
        (
            bit_count(x["parity"][word].bitwiseXOR(y["parity"][word]))
            for word in range(PARITY_WORDS)
        ),
    )
    distance_lower_bound = greatest(parity_distance, F.abs(x["size"] - y["size"]))
    percent = config.percent
    is_candidate = (x["group"] != y["group"]) & (
        distance_lower_bound * (100 + percent)
        <= (x["size"] + y["size"]) * (100 - percent)
    )
    candidates = tiled_join(
        entries.select(*join_side_cols("x", col("probes"))),
        minority_entries,
        ["list", "probes"],
        is_candidate,
    )
    return _pairs(candidates, "x.id", "y.id")


def _pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return df.select(
        least(left_col, right_col).alias("a"), greatest(left_col, right_col).alias("b")
    ).distinct()
