"""Approximate statistics from sketches, which are built in one scan without shuffling the input rows."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tidemark.functions.columns import count_rows, create_local_df
from tidemark.functions.times import epoch_seconds, is_plausible_epoch_seconds

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1000
# A KLL sketch of this size has a rank error of about 0.07% of the row count.
_KLL_SIZE = 4000

_SKETCH_MERGE_BUCKETS = 256

_DELAY_QUANTILES = {"delay_p50": 0.5, "delay_p90": 0.9, "delay_p99": 0.99}


def compute_balanced_ranges(records_df: DataFrame, num_ranges: int) -> DataFrame:
    """Split the cursor `ts` into `num_ranges` ranges with similar row counts for parallel loading.

    Returns `range_no`, `upper_bound` and the exact `rows_in`. Bounds are actual cursor values, so
    ties stay together and a range may be empty. The KLL sketch stores 64-bit integers exactly,
    whereas `percentile_approx` would round large ones to doubles.
    """
    ts = col("ts")
    schema = "range_no int, upper_bound bigint, rows_in bigint"
    partial_sketches_df = _group_by_merge_bucket(records_df).agg(
        kll_sketch_agg_bigint(ts, _KLL_SIZE).alias("sketch"), F.max(ts).alias("top")
    )
    merged_sketch = kll_merge_agg_bigint("sketch", _KLL_SIZE)
    sketch_df = partial_sketches_df.agg(
        merged_sketch.alias("sketch"), F.max("top").alias("top")
    )
    ranks = array(
        *(lit(range_no / num_ranges) for range_no in range(1, num_ranges + 1))
    )
    quantiles = kll_sketch_get_quantile_bigint("sketch", ranks)
    quantiles_row = (
        sketch_df.where(col("top").isNotNull()).select(quantiles, "top").first()
    )
    if quantiles_row is None:
        return create_local_df(records_df.sparkSession, [], schema)
    bounds = [*quantiles_row[0][:-1], quantiles_row.top]
    cumulative_counts = records_df.agg(
        *(count_if(ts <= bound) for bound in bounds)
    ).first()
    row_counts = [
        current - previous for previous, current in pairwise([0, *cumulative_counts])
    ]
    return create_local_df(
        records_df.sparkSession,
        zip(range(1, num_ranges + 1), bounds, row_counts),
        schema,
    )


def estimate_arrival_delays(records_df: DataFrame) -> DataFrame:
    """Estimate each feed's p50, p90 and p99 delay in seconds between a row's cursor and its arrival."""
    delay = epoch_seconds(col("arrived_at")) - col("ts")
    quantiles = percentile_approx(
        delay, list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    feed_stats_df = (
        records_df.where(is_plausible_epoch_seconds(col("ts")))
        .groupBy("feed_id")
        .agg(count_rows().alias("row_count"), quantiles.alias("delays"))
    )
    quantile_columns = [
        col("delays")[index].alias(name) for index, name in enumerate(_DELAY_QUANTILES)
    ]
    return feed_stats_df.select("feed_id", "row_count", *quantile_columns)


def find_frequent_cursors(records_df: DataFrame, min_support: float) -> DataFrame:
    """Find the `ts` values whose fraction of all rows is at least `min_support`.

    False positives are possible, but none below half of `min_support`. A frequent-items sketch
    overestimates by at most 3.5 * row count / tracked items. It is sized to keep that error below a
    fifth of `min_support`, and results are filtered at three quarters of `min_support`.
    """
    k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(20 / min_support)
    sketch = call_function("approx_top_k_accumulate", col("ts"), lit(max_items_tracked))
    partial_sketches_df = _group_by_merge_bucket(records_df).agg(
        sketch.alias("sketch"), count_rows().alias("rows")
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    # Spark cannot combine zero sketches. Grouping by a constant yields no group for empty input.
    sketch_df = partial_sketches_df.groupBy(lit(True)).agg(
        merged_sketch.alias("sketch"), F.sum("rows").alias("rows")
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    return (
        sketch_df.select("rows", inline(top_k))
        .where(col("count") >= col("rows") * (0.75 * min_support))
        .select(col("item").alias("ts"), col("count").alias("row_estimate"))
    )


def _group_by_merge_bucket(records_df: DataFrame) -> GroupedData:
    """Bucket rows by partition ID to pre-merge the per-task sketches and keep the final merge small."""
    return records_df.withColumn(
        "_lane", spark_partition_id() % _SKETCH_MERGE_BUCKETS
    ).groupBy("_lane")
