"""Test the corpus pipeline on synthetic documents and the built-in queries on the sample tables."""

import html
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_multiset, create_df, collect_tuples
from tidemark.llm import mixing, queries
from tidemark.queries.tables import Tables

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def write_tables(spark, output_dir, doc_rows, benchmark_rows):
    with_conflicting_columns(
        create_df(spark, doc_rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    benchmark_text = generate_text(rng, 20)
    texts = [generate_text(rng, 100) for _ in range(30)] + [generate_text(rng, 20_000)]
    texts_to_remove = {
        40: None,
        41: "",
        42: "12 34",
        50: texts[0],
        51: f"{texts[1]} more",
        60: f"{generate_text(rng, 90)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "en", [None, "web"][doc_id % 2])
        for doc_id, text in [*enumerate(texts), *texts_to_remove.items()]
    ]
    write_tables(
        spark,
        tmp_path,
        [*rows, rows[2], (None, generate_text(rng, 9), None, None)],
        [(1, benchmark_text)],
    )

    docs, removed_ids = Tables(spark, str(tmp_path))["documents"], []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.columns == input_df.columns + (
            ["shard", "slot"] if name == "sharding" else []
        )
        removed_ids.append(
            {
                doc_id
                for (doc_id,) in set(collect_tuples(input_df, "doc_id"))
                - set(collect_tuples(docs, "doc_id"))
            }
        )
    assert removed_ids == [{40, 41, 42}, {50, 51}, {60}, set(), set()]
    assert (
        docs.count()
        == input_df.count()
        == docs.select("shard", "slot").distinct().count()
        > len(texts) + 2
    )


def test_slots_follow_curriculum_order_and_duplicates_are_rarely_adjacent(
    spark, tmp_path
):
    rng = random.Random(15)
    write_tables(
        spark,
        tmp_path,
        [
            (doc_id, generate_text(rng, 10), "en", "ab"[doc_id % 2])
            for doc_id in range(900)
        ],
        [],
    )
    docs = Tables(spark, str(tmp_path))["documents"]
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    sharded_df = corpus_pipeline.assign_shards(
        spark, spark.read.parquet(str(tmp_path / "mixed")), ""
    )
    plan_df = mixing.plan_curriculum(
        docs, queries.build_ramp_schedules(docs), queries.MIX_BUDGET
    )
    positions = dict(collect_tuples(plan_df, "doc_id", "positions"))
    rows = sorted(collect_tuples(sharded_df, "shard", "slot", "doc_id"))
    current_position = 0
    for _, slot, doc_id in rows:
        next_positions = [
            position
            for position in positions[doc_id]
            if position >= current_position or slot == 0
        ]
        assert next_positions
        current_position = next_positions[0]
    assert (
        len(rows) > 1300
        and sum(previous[2] == current[2] for previous, current in pairwise(rows)) < 5
    )


def test_language_filter_raises_on_unlabelled_corpus(spark):
    with pytest.raises(ValueError, match="nothing to learn"):
        corpus_pipeline.keep_known_languages(
            spark,
            create_df(spark, [(1, "some text", None, "web")], DOCUMENTS_SCHEMA),
            "",
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_language_predictions_are_accurate_on_held_out_sample_documents(
    spark, sample_folder
):
    predictions_df = queries.document_languages(spark, sample_folder).where(
        "held_out AND lang_pred <> 'und'"
    )
    pairs = collect_tuples(
        predictions_df.join(Tables(spark, sample_folder)["documents"], "doc_id"),
        "lang",
        "lang_pred",
    )
    assert sum(lang == predicted for lang, predicted in pairs) >= 0.97 * len(pairs) > 0


def test_extracts_article_element_text_from_sample_pages(spark, sample_folder):
    def extract_article(page_html):
        blocks = re.split(
            r"<(?:/?p|/?h1|br)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        page_id: extract_article(page_html)
        for page_id, page_html in collect_tuples(
            Tables(spark, sample_folder)["pages"], "page_id", "html"
        )
    }
    assert (
        dict(
            collect_tuples(
                queries.page_articles(spark, sample_folder), "page_id", "text"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.deduplicated_lines, "documents"),
        (queries.archived_pages, "pages"),
        (queries.curriculum_mix, "documents"),
        (queries.embedding_groups, "embeddings"),
        (queries.balanced_shards, "documents"),
        (queries.jaccard_groups, "documents"),
    ],
)
def test_queries_return_one_row_per_input_row(spark, sample_folder, query, table):
    input_df = Tables(spark, sample_folder)[table]
    assert sorted(
        collect_tuples(query(spark, sample_folder), input_df.columns[0])
    ) == sorted(collect_tuples(input_df, input_df.columns[0]))


def test_rows_with_duplicate_or_null_ids_keep_their_text(spark, any_plan):
    rows = [
        (doc_id, f"text number {i}", "en", "web")
        for doc_id in (None, 7)
        for i in range(5)
    ]
    rows += [rows[0], (7, rows[5][1], "fr", "web"), (8, "one more text", None, "web")]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "tags", create_map(lit("kind"), lit("note"))
    )
    columns = docs.columns[:4]
    sharded_df = corpus_pipeline.assign_shards(spark, docs, "")
    assert collect_multiset(sharded_df, *columns) == Counter(rows)
    # Upsampling a source by 1.5x includes each of its rows once or twice.
    mixed_counts = collect_multiset(
        corpus_pipeline.mix_sources(spark, docs, ""), *columns
    )
    assert all(
        count <= mixed_counts[row] <= 2 * count for row, count in Counter(rows).items()
    )


def test_upsampled_duplicates_are_assigned_to_the_same_shard(spark):
    rng = random.Random(16)
    rows = [(doc_id, generate_text(rng, 10), "en", "web") for doc_id in range(600)]
    sharded_df = corpus_pipeline.assign_shards(
        spark, create_df(spark, rows + rows[:300], DOCUMENTS_SCHEMA), ""
    )
    assignments = collect_tuples(sharded_df, "doc_id", "shard")
    assert (len(assignments), len(set(assignments))) == (900, 600)
    assert {shard for _, shard in assignments} == set(range(24))
