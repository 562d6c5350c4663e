"""Test the containment search against a brute-force comparison of every item and document."""

import random
import re

import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    perturb_words,
    with_conflicting_columns,
)
from tests.support import create_df, get_executed_plan, collect_tuples
from tidemark.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
)


def create_items_df(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "item_id long, text string"))


def brute_force_containment(docs, items, config):
    def extract_shingles(text, width):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        width = min(width, len(words))
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
            if words
        }, width

    scores = {}
    for item_id, item_text in items:
        item_shingles, width = extract_shingles(item_text, config.words)
        for doc_id, text in docs:
            overlap = len(item_shingles & extract_shingles(text, width)[0])
            if (
                item_shingles
                and None not in (doc_id, item_id)
                and 100 * overlap >= config.percent * len(item_shingles)
            ):
                scores[doc_id, item_id] = max(
                    scores.get((doc_id, item_id), 0), overlap / len(item_shingles)
                )
    return {(*pair, score) for pair, score in scores.items()}


@pytest.mark.parametrize(
    "containment", [ContainmentConfig(), ContainmentConfig(3, 50)], ids=str
)
def test_contaminated_pairs_match_brute_force(spark, any_plan, containment):
    rng = random.Random(3)
    texts = [
        generate_text(rng, num_words)
        for num_words in (1, 2, 5, 6, 12, 20, 21, 36, 37, 60, 140)
    ] + ["Où est-ce ÇA"]
    items = [
        *enumerate(texts),
        (3, texts[3]),
        (4, texts[5]),
        (20, None),
        (21, "?!"),
        (None, texts[6]),
    ]
    docs = [
        (
            doc_id,
            f"{generate_text(rng, rng.choice([0, 5, 400]))} "
            f"{perturb_words(rng, rng.choice(texts), rng.randrange(4))}.",
        )
        for doc_id in range(90)
    ]
    docs += [docs[0], (91, None), (92, ""), (None, texts[7]), (93, "« où EST\nce ça »")]
    docs.append((94, f"{generate_text(rng, 20_000)} {texts[4].upper()}"))
    expected = brute_force_containment(docs, items, containment)
    assert {(93, 11, 1.0), (94, 4, 1.0)} <= expected and any(
        score < 1 for _, _, score in expected
    )
    result_df = find_contamination(
        create_documents_df(spark, docs), create_items_df(spark, items), containment
    )
    assert sorted(collect_tuples(result_df)) == sorted(expected)
    assert "Python" not in get_executed_plan(result_df)


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs_df = create_documents_df(
        spark, [(1, "so: a b c d e f!"), (2, "a b c x d e f"), (3, None)]
    )
    clean_df = drop_contaminated(docs_df, create_items_df(spark, [(1, "a b c d e f")]))
    assert (clean_df.columns, set(collect_tuples(clean_df, "doc_id"))) == (
        docs_df.columns,
        {(2,), (3,)},
    )


def test_empty_input_returns_no_matches(spark):
    assert find_contamination(
        create_documents_df(spark, []), create_items_df(spark, [(1, "a")])
    ).isEmpty()
    assert find_contamination(
        create_documents_df(spark, [(1, "a")]), create_items_df(spark, [])
    ).isEmpty()
