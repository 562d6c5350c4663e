"""Queries that run the operators with production settings, given a session and a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `benchmark` (item_id, text), `embeddings`
(vec_id, embedding), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    get,
    length,
    lit,
    md5,
    octet_length,
    sha2,
    transform,
    try_element_at,
    unhex,
)

from tidemark.llm import (
    chat,
    decontamination,
    embeddings,
    infilling,
    jaccard,
    language,
    lines,
    mixing,
    reply_trees,
    sharding,
    suffix_tree,
    warc,
    wrappers,
)
from tidemark.llm.edit_batches import NUMPY_KERNELS
from tidemark.llm.ordering import with_stored_order
from tidemark.llm.set_signatures import SimilarityConfig
from tidemark.operators.joins import with_join_hint
from tidemark.operators.ordering import number_rows
from tidemark.queries.tables import Tables
from tidemark.storage.scratch import store, create_workspace

MIX_BUDGET = mixing.WordBudget(share=1.5, max_repeats=2)
MEAN_WEIGHTS = (5.0, 2.0, 1.0)
SHARDING_CONFIG = sharding.ShardingConfig(shards=24)
INFILLING_CONFIG = infilling.InfillingConfig(seed=7, percent=100, spm_percent=50)

# Storage size of a row, excluding its text.
_ROW_OVERHEAD_BYTES = 8


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, and return sizes and hashes of its turns and loss-mask text."""
    formatted = chat.format_chats(
        reply_trees.select_best_paths(reply_trees.thread_by_turn(turns))
    )
    parsed = formatted.withColumn(
        "read", chat.parse_chat(col("formatted"), col("loss_spans"))
    )
    serialized_turns = transform(
        "read.turns",
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("read.turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("read.loss_text").cast("long").alias("loss_chars"),
        sha2("read.loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that already appear in an earlier document, allowing one edit per 30 characters."""
    docs = Tables(spark, sf_dir)["documents"].select("doc_id", "text")
    return lines.drop_duplicate_lines(docs, kernels=NUMPY_KERNELS).select(
        "doc_id", "text", "lines_removed"
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, using wrappers induced from pages of the same host."""
    pages = Tables(spark, sf_dir)["pages"]
    articles = wrappers.extract_articles(pages, wrappers.induce_wrappers(pages))
    return articles.withColumn("n_chars", length("text").cast("long"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a new workspace, then read them back and list the payloads."""
    archive_dir = create_workspace(spark, "archives") / "pages"
    warc.write_archives(Tables(spark, sf_dir)["pages"], archive_dir, datetime.now(UTC))
    return warc.list_payloads(warc.read_archives(archive_dir))


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions in a mix 1.5 times the corpus size."""
    docs = Tables(spark, sf_dir)["documents"]
    plan = mixing.plan_curriculum(docs, build_ramp_schedules(docs), MIX_BUDGET)
    ordered = plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
    return ordered.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        get("positions", 0).alias("first_position"),
        try_element_at("positions", lit(-1)).alias("last_position"),
    )


def build_ramp_schedules(docs: DataFrame) -> DataFrame:
    """Build linear schedules starting at 1, with means cycling through `MEAN_WEIGHTS` by source name, nulls last."""
    sources = store(docs.select("source").distinct()).rows.withColumn(
        "unnamed", col("source").isNull()
    )
    ranked = number_rows(sources, ["unnamed", "source"], "rank")
    mean_weight = lit(list(MEAN_WEIGHTS))[(col("rank") - 1) % len(MEAN_WEIGHTS)]
    return ranked.select(
        "source", array(lit(1.0), 2 * mean_weight - 1).alias("weights")
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbor count and near-duplicate group at a cosine similarity threshold of 0.9."""
    return embeddings.find_near_duplicate_groups(Tables(spark, sf_dir)["embeddings"])


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents contaminated by a benchmark item, with the item and the fraction of it that matched."""
    tables = Tables(spark, sf_dir)
    return decontamination.find_contamination(tables["documents"], tables["benchmark"])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding one third of the documents (`held_out`) from training."""
    docs = Tables(spark, sf_dir)["documents"].withColumn(
        "held_out", is_held_out(col("doc_id"))
    )
    model = language.train_language_model(docs.where(~col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def is_held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    return crc32(doc_id.cast("string").cast("binary")) % folds == fold


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, co-locating identical texts."""
    return shards_by_text(Tables(spark, sf_dir)["documents"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def with_shards(docs: DataFrame) -> DataFrame:
    """Add or replace the `shard` and `slot` columns of `docs`. Duplicate rows each get their own slot.

    Slots increase in storage order. All rows with identical text, including duplicates of one document,
    are linked, so they share a shard if one has capacity, and each keeps its own place in that order.
    """
    ordered = with_stored_order(docs.drop("shard", "slot"))
    doc_stats = _compute_size_and_digest(
        ordered.select(col("step").alias("doc_id"), "row"), col("row.text")
    )
    edges = sharding.build_equality_edges(doc_stats, "digest")
    assignments = sharding.assign_shards(
        doc_stats.select("doc_id", "size"), edges, SHARDING_CONFIG, order=["doc_id"]
    )
    return ordered.join(
        with_join_hint(
            store(assignments.drop("size")).renamed("step", "shard", "slot")
        ),
        "step",
    ).select("row.*", "shard", "slot")


def shards_by_text(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot`. Null texts add no bytes or edges."""
    checksum = crc32(coalesce(col("text").cast("binary"), lit(b""))).alias("text_crc32")
    doc_stats = _compute_size_and_digest(docs, col("text"), checksum)
    return sharding.assign_shards(
        doc_stats.drop("digest"),
        sharding.build_equality_edges(doc_stats, "digest"),
        SHARDING_CONFIG,
    )


def _compute_size_and_digest(
    docs: DataFrame, text: Column, *extra_cols: Column
) -> DataFrame:
    size = coalesce(octet_length(text), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    return store(
        docs.select(
            "doc_id", size.alias("size"), *extra_cols, unhex(md5(text)).alias("digest")
        )
    ).rows


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 85% over 4-word shingles."""
    return jaccard.similar_groups(
        Tables(spark, sf_dir)["documents"], SimilarityConfig(words=4, percent=85)
    )


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle to each document, hashing the restored text to verify the round trip."""
    infilled = infilling.fill_in_middle(
        Tables(spark, sf_dir)["documents"].select("doc_id", "text"), INFILLING_CONFIG
    )
    restored = infilling.restore_text(col("output"), col("form"), INFILLING_CONFIG)
    return infilled.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restored, 256).alias("restored_sha256"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's log probability with a suffix tree, excluding one seventh (`held_out`) from training."""
    docs = Tables(spark, sf_dir)["documents"]
    held_out = coalesce(is_held_out(col("doc_id"), folds=7, fold=2), lit(False))
    tree = suffix_tree.train_suffix_tree(docs.where(~held_out))
    return suffix_tree.score_documents(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
