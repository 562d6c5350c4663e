"""Corpus preparation pipeline: language filtering, deduplication, decontamination, mixing and sharding.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, jaccard, language, mixing, queries
from tidemark.queries.tables import Tables
from tidemark.storage.scratch import create_workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents in unknown languages.

    A document is dropped if its text is null, has no letters, or its top language has probability below 0.5.
    Raises `ValueError` if there are texts with letters but none has a `lang`, as all would then be dropped.
    """
    model = language.train_language_model(docs)
    if not model.languages and not docs.where(language.has_letter()).isEmpty():
        raise ValueError(
            "no document has both a lang and a letter, so there is nothing to learn from"
        )
    return language.filter_by_language_score(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ID in each group.

    Documents match when their 5-word shingles have Jaccard similarity >= 0.8. Texts without words are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Texts without words are kept.

    Exclude items made of one or two common words from the table: every document containing them is dropped.
    """
    return decontamination.drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero, one or two times by the curriculum.

    Null texts and texts without words are never sampled. A null source is treated as its own source, and
    duplicate rows count separately. The next stage relies on file and row order for the training order.
    """
    plan = mixing.plan_curriculum(
        docs, queries.build_ramp_schedules(docs), queries.MIX_BUDGET
    )
    return mixing.apply_curriculum(docs, plan)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `shard` and `slot`; within a shard, slots increase in training order.

    Duplicates introduced by mixing go to the same shard, so no other shard trains on that text.
    All rows are preserved, including those with null text or a null or duplicate ID.
    """
    return queries.with_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each as Parquet in the shared workspace."""
    workspace = create_workspace(spark, "corpus")
    docs = Tables(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet((workspace / name).path)
        docs = spark.read.parquet((workspace / name).path)
    return docs
