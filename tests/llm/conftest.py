"""Use fewer shuffle partitions to speed up the LLM operators, which run many small stages."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
