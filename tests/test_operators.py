"""Row numbering, running aggregates and joins: correct on every plan and balanced under skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.support import (
    collect_multiset,
    create_df,
    nulls_first,
    get_executed_plan,
    collect_tuples,
)
from tidemark.operators.joins import (
    as_of_join,
    lookup_join,
    range_join,
    salted_join,
    null_safe_anti_join,
)
from tidemark.operators.ordering import (
    OrderedGroups,
    adjacent_value,
    number_rows,
    running_max,
    running_min,
    running_sum,
)


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size for _, size in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_rows_are_numbered_in_order_without_gaps(spark, any_plan):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, -1, 5, 5]), rng.choice([None, "", "b", "é"]))
        for _ in range(200)
    ]
    numbered_df = number_rows(create_df(spark, rows, "a int, b string"), ["a", "b"])
    expected = [
        (*row, row_no) for row_no, row in enumerate(sorted(rows, key=nulls_first), 1)
    ]
    assert collect_tuples(numbered_df.orderBy("row_no")) == expected


def test_number_rows_distributes_duplicates_across_partitions(spark, split_plans):
    duplicates_df = spark.range(0, 8000, numPartitions=16).select(
        lit("same").alias("value")
    )
    assert max_partition_fraction(number_rows(duplicates_df, ["value"])) < 0.3


def test_running_aggregates_over_preceding_and_following_rows(spark, any_plan):
    rng = random.Random(1)
    keys = [None, None, "hot", "hot", "hot", "cold"]
    rows = [
        (rng.choice(keys), at, rng.choice([None, *range(-9, 9)])) for at in range(150)
    ]
    value = col("value")
    aggregates = {
        "sum_before": running_sum(value),
        "sum_after": running_sum(value, after=True),
        "max_before": running_max(value),
        "min_after": running_min(value, after=True),
        "previous": adjacent_value(col("at")),
        "next": adjacent_value(col("at"), after=True),
    }
    groups = OrderedGroups.of(
        create_df(spark, rows, "key string, at int, value bigint"), ["key"], ["at"]
    )
    expected = Counter()
    for key, at, row_value in rows:
        preceding = [row for row in rows if row[0] == key and row[1] < at]
        following = [row for row in rows if row[0] == key and row[1] > at]
        earlier, later = (
            [row[2] for row in frame if row[2] is not None]
            for frame in (preceding, following)
        )
        extremes = max(earlier, default=None), min(later, default=None)
        adjacent = preceding[-1][1] if preceding else None, (
            following[0][1] if following else None
        )
        expected[
            key, at, row_value, sum(earlier), sum(later), *extremes, *adjacent
        ] += 1
    assert collect_multiset(groups.with_running(**aggregates).rows) == expected


def test_running_sum_splits_skewed_group_across_partitions(spark, split_plans):
    df = spark.range(0, 8000, numPartitions=8).withColumn("key", lit(1))
    totals_df = (
        OrderedGroups.of(df, ["key"], ["id"])
        .with_running(before=running_sum(lit(1)))
        .rows
    )
    assert max_partition_fraction(totals_df.where(col("before") == col("id"))) < 0.2
    assert totals_df.where(col("before") != col("id")).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, any_plan, how):
    keys = [1] * 60 + [None] * 30 + [2, 3, 3]
    df = create_df(
        spark, [(key, i % 4) for i, key in enumerate(keys)], "key int, size int"
    )
    lookup_df = create_df(
        spark, [(1, 0), (1, 2), (3, 0), (4, 0), (None, 0)], "key int, least int"
    )
    condition = col("size") > col("least")
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "other"),
        (col("key") == col("other")) & condition,
        how,
    )
    assert collect_multiset(
        lookup_join(df, lookup_df, ["key"], how, condition)
    ) == collect_multiset(expected_df.drop("other"))


def test_lookup_join_broadcasts_small_table_and_salts_large_table(spark, request):
    df = spark.range(0, 8000, numPartitions=16).withColumn("key", lit(1))
    lookup_df = create_df(spark, [(1, "one")], "key int, name string")
    assert "Exchange hashpartitioning" not in get_executed_plan(
        lookup_join(df, lookup_df, ["key"])
    )

    request.getfixturevalue("split_plans")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    assert max_partition_fraction(lookup_join(df, lookup_df, ["key"])) < 0.6


def test_null_safe_anti_join_treats_nulls_as_equal(spark, any_plan):
    df = create_df(
        spark, [(None, 1), ("", 1), ("a", None), ("a", 2)], "a string, b int"
    )
    existing_df = create_df(
        spark, [(None, 1), ("a", None), ("z", 9)], "a string, b int"
    )
    assert collect_multiset(null_safe_anti_join(df, existing_df, ["a", "b"])) == {
        ("", 1): 1,
        ("a", 2): 1,
    }


def test_as_of_join_matches_latest_strictly_earlier_version(spark, any_plan):
    versions = [("many", since, since * 10) for since in range(0, 30, 3)] + [
        ("few", 5, None),
        ("few", 9, 1),
    ]
    rows = [(key, at) for key in ("many", "few", "none") for at in range(32)] * 2
    expected = Counter()
    for key, at in rows:
        earlier = [
            version[1:] for version in versions if version[0] == key and version[1] < at
        ]
        expected.update((key, at, *version) for version in earlier[-1:])
    joined_df = as_of_join(
        create_df(spark, rows, "key string, at int"),
        create_df(spark, versions, "key string, since int, value int"),
        ["key"],
        at="at",
        since="since",
    )
    assert collect_multiset(joined_df, "key", "at", "since", "value") == expected


def test_range_join_matches_rows_within_inclusive_bounds(spark, any_plan):
    ranges = [
        ("one", 1, 1),
        ("edge", 127, 129),
        ("long", 100, 600_000),
        ("same", 127, 129),
    ]
    numbered_df = spark.range(1, 600_001).toDF("row_no")
    joined_df = range_join(
        numbered_df,
        create_df(spark, ranges, "name string, first_row bigint, last_row bigint"),
    )
    stats_df = joined_df.groupBy("name").agg(
        F.min("row_no"), F.max("row_no"), count("row_no")
    )
    assert collect_multiset(stats_df) == Counter(
        (*row_range, row_range[2] - row_range[1] + 1) for row_range in ranges
    )


def test_salted_join_salts_hot_key_and_preserves_all_rows(spark, split_plans):
    rows = [(0 if number % 2 else number, number) for number in range(200)]
    df = create_df(spark, rows, "key long, number long").repartition(8)
    lookup_df = create_df(
        spark, [(key, -key) for key in range(200)], "key long, value long"
    )
    joined_df = salted_join(df, lookup_df, ["key"])
    assert collect_multiset(joined_df) == {
        (key, number, -key): 1 for key, number in rows
    }
    assert "_salt" in get_executed_plan(joined_df)
    assert "_salt" not in get_executed_plan(
        salted_join(df.limit(5), lookup_df, ["key"], at_most=5)
    )
