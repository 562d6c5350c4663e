"""Synthetic text generators and brute-force reference implementations for tests."""

import random
from collections.abc import Hashable, Iterable

from tests.support import create_df

# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "id",
    "size",
    "key",
    "row",
    "words",
    "lines",
    "kept",
    "component",
    "position",
    "_salt",
)


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def perturb_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to `num_edits` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) rows and add `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return {node: min(component) for node, component in components.items()}


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current = [row]
        for column, right_char in enumerate(right, 1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]
