"""Salting distributes hot keys across tasks regardless of how the input is partitioned."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import collect_multiset, create_df
from tidemark.operators.joins import salted_join


@pytest.mark.parametrize(
    ("partitions", "value"),
    [(1, "named_struct('a.b', id)"), (40, "0")],
    ids=["one partition", "copies"],
)
def test_each_partition_holds_less_than_half_of_hot_key_rows(
    spark, split_plans, partitions, value
):
    df = spark.range(400, numPartitions=partitions).selectExpr(
        "id div 400 AS key", f"{value} AS value", "map('unhashable', id) AS extra"
    )
    joined_df = salted_join(
        df,
        create_df(spark, [(0, "hot"), (1, "cold")], "key long, name string"),
        ["key"],
    )
    partition_sizes = collect_multiset(joined_df, spark_partition_id(), "name")
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) < 200
