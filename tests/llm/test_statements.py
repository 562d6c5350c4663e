"""Test the built-in queries against their reference SQL statements on the sample tables."""

import pytest

from tests.support import assert_matches_sql
from tidemark.llm import queries, statements


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, statements.PAYLOADS_AND_REVISITS_SQL),
        (queries.embedding_groups, statements.COSINE_GROUPS_SQL),
        (queries.benchmark_leaks, statements.CONTAINED_ITEMS_SQL),
        (queries.jaccard_groups, statements.SHINGLE_GROUPS_SQL),
        (queries.infilled_documents, statements.INFILLED_LINES_SQL),
    ],
    ids=["archives", "embeddings", "leaks", "jaccard", "infilling"],
)
def test_queries_match_reference_sql(spark, sample_folder, query, statement):
    assert_matches_sql(query(spark, sample_folder), statement, sample_folder)
