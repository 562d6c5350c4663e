"""Test reply-tree path selection against a leaf-to-root traversal, and round-trip the chat template.

All conversation turns are synthetic.
"""

import hashlib
import random

from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_tuples
from tidemark.llm import chat, queries, reply_trees

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_paths(messages, branches):
    expected = set()
    for conv_id in {message[0] for message in messages}:
        tree = {
            message[1]: message
            for message in messages
            if message[0] == conv_id and message[1] is not None
        }
        paths = []
        for leaf in set(tree) - {message[2] for message in tree.values()}:
            path = [tree[leaf]]
            while path[0][2] in tree and len(path) <= len(tree):
                path.insert(0, tree[path[0][2]])
            if len(path) <= len(tree):
                mean_score = sum(message[5] or 0 for message in path) / len(path)
                paths.append(
                    (
                        -mean_score,
                        -len(path),
                        leaf,
                        tuple(message[4] for message in path),
                    )
                )
        expected |= {
            (conv_id, branch, *path[2:])
            for branch, path in enumerate(sorted(paths)[:branches], 1)
        }
    return expected


def test_best_paths_match_brute_force(spark):
    rng = random.Random(4)

    def make_message(conv_id, message_id, parent_id):
        return (
            conv_id,
            message_id,
            parent_id,
            "user",
            f"{conv_id}/{message_id}",
            rng.choice([None, 0.0, 1.0, 2.0, -1.0]),
        )

    messages = [
        make_message(conv_id, i, rng.randrange(max(0, i - 4), i) if i else None)
        for conv_id in (None, 1, 2)
        for i in range(25)
    ]
    messages += [make_message(3, i, i - 1) for i in range(33)]
    messages += [make_message(4, i, 0 if i else None) for i in range(60)]
    messages += [
        make_message(5, *edge)
        for edge in [(1, 2), (2, 1), (3, 1), (4, 4), (5, 99), (6, 5), (None, 6)]
    ]
    messages += messages[:5]
    paths_df = reply_trees.select_best_paths(
        with_conflicting_columns(create_df(spark, messages, MESSAGES_SCHEMA)),
        branches=3,
    )
    actual = [
        (*row[:3], tuple(row[3]))
        for row in collect_tuples(
            paths_df, "conv_id", "branch", "leaf_id", "turns.text"
        )
    ]
    assert len(actual) == len(set(actual))
    assert set(actual) == brute_force_paths(messages, 3)


def test_replies_to_skewed_parent_are_distributed_across_tasks(spark, split_plans):
    # Synthetic skew: one question with 300 replies.
    messages = [(None, 0, None, "user", "?", 0.0)]
    messages += [(None, i, 0, "assistant", str(i), i % 7.0) for i in range(1, 301)]
    messages_df = create_df(spark, messages, MESSAGES_SCHEMA)
    edge_exprs = ["struct(conv_id) AS tree", "message_id", "parent_id AS up"]
    nodes_df = messages_df.selectExpr(
        *edge_exprs, "0L AS body", "0L AS depth", "score AS total"
    )
    replies_df = reply_trees._build_ancestor_levels(nodes_df)[-1].rows.where(
        "depth = 1"
    )
    task_counts_df = (
        replies_df.selectExpr("input_file_name() AS task").groupBy("task").count()
    )
    assert max(count for _, count in collect_tuples(task_counts_df)) < 250
    paths_df = reply_trees.select_best_paths(messages_df, branches=3)
    actual = {
        (*row[:3], tuple(row[3]))
        for row in collect_tuples(
            paths_df, "conv_id", "branch", "leaf_id", "turns.text"
        )
    }
    assert actual == brute_force_paths(messages, 3)


def test_template_round_trips_text_without_turn_injection(spark):
    rng = random.Random(5)
    fragments = [
        *chat.CONTROL_STRINGS,
        "\\",
        "\n",
        "<",
        "|",
        ">",
        "[",
        "/s>",
        "🌱",
        "<|assistant|>\n",
        " ",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            {"role": rng.choice(["assistant", random_text()]), "text": random_text()}
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    paths_df = create_df(
        spark,
        [(turns, "x") for turns in [*chats, [], None]],
        "turns array<struct<role:string,text:string>>, formatted string",
    )
    parsed_col = chat.parse_chat(col("formatted"), col("loss_spans"))
    for turns, formatted, parsed in collect_tuples(
        chat.format_chats(paths_df), "turns", "formatted", parsed_col
    ):
        turns = turns or []
        assert parsed.turns == turns
        assert parsed.loss_text == "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )
        assert formatted.count("</s>") == len(turns) and "[INST]" not in formatted


def test_groups_rows_into_conversations_in_turn_order(spark, any_plan):
    long_text = "é" * 200_000
    rows = [
        (1, 5, "assistant", long_text),
        (1, None, "user", "last"),
        (1, -1, None, None),
        (None, 0, "assistant", "</s>"),
    ]
    rows += [
        (1, 2, "assistant", "b"),
        (1, 2, "assistant", "a"),
        (1, 2, "assistant", "a"),
    ]

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = f"\n\nassistant\na\nassistant\na\nassistant\nb\nassistant\n{long_text}\nuser\nlast\n"
    assert set(
        collect_tuples(
            queries.chat_digests(
                with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
            ).drop("formatted_chars")
        )
    ) == {
        (1, 6, sha256_hex(transcript), 200_003, sha256_hex(f"aab{long_text}")),
        (None, 1, sha256_hex("assistant\n</s>\n"), 4, sha256_hex("</s>")),
    }


def test_empty_input_returns_no_conversations(spark):
    assert queries.chat_digests(create_df(spark, [], TURNS_SCHEMA)).isEmpty()
