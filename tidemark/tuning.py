"""Session-level thresholds for switching from a cheap plan to one that distributes the work.

These settings affect execution plans, never results.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tidemark.broadcastBytes"
TASK_ROWS = "spark.tidemark.taskRows"
FAN_OUT = "spark.tidemark.fanOut"
LISTED_PATHS = "spark.tidemark.listedPaths"
BLOOM_FILTER_KEYS = "spark.tidemark.sieveKeys"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a join side is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def task_rows(spark: SparkSession) -> int:
    """Return the number of rows a single task may always process, regardless of skew."""
    return int(spark.conf.get(TASK_ROWS, "50000"))


def fan_out(spark: SparkSession) -> int:
    """Return the maximum join fan-out per row. Keys that exceed it use a sort-based plan."""
    return int(spark.conf.get(FAN_OUT, "32"))


def listed_paths(spark: SparkSession) -> int:
    """Return the maximum number of paths to collect to the driver and pass to a reader."""
    return int(spark.conf.get(LISTED_PATHS, "1000"))


def bloom_filter_keys(spark: SparkSession) -> int:
    """Return the maximum number of keys per Bloom filter. Larger key sets take multiple passes."""
    return int(spark.conf.get(BLOOM_FILTER_KEYS, "16000000"))


def partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def applied(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark `settings` without overriding any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
