"""Range joins checked against brute force, and late-record detection on a feed shared by 1,000 jobs."""

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from tests.support import (
    HIGHEST,
    LOWEST,
    collect_multiset,
    create_df,
    count_read_and_shuffled_rows,
)
from tidemark.fleet.delivery import find_late_records
from tidemark.operators.ranges import threshold_join, box_range_join


def random_nullable_long(rng):
    return rng.choice([None, LOWEST, HIGHEST, *range(20)])


def test_threshold_join_matches_rows_at_or_below_threshold(spark, any_plan):
    rng = random.Random(1)
    rows, thresholds = (
        [
            (rng.choice([1, 1, 2, key, None]), random_nullable_long(rng))
            for _ in range(200)
        ]
        for key in (3, 4)
    )
    joined_df = threshold_join(
        create_df(spark, rows, "key int, y long"),
        create_df(spark, thresholds, "key int, top long"),
        ["key"],
        col("y"),
        col("top"),
    )
    assert collect_multiset(joined_df) == Counter(
        (key, y, y_max)
        for key, y in rows
        for threshold_key, y_max in thresholds
        if None not in (key, y, y_max) and key == threshold_key and y <= y_max
    )


def test_box_range_join_matches_rows_within_bounds(spark, any_plan):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, 2, 3]), random_nullable_long(rng), random_nullable_long(rng))
        for _ in range(300)
    ]
    boxes = [
        (
            rng.choice([1, 1, 2, 4]),
            random_nullable_long(rng),
            random_nullable_long(rng),
            random_nullable_long(rng),
        )
        for _ in range(200)
    ]
    boxes_df = create_df(spark, boxes, "key int, after long, through long, top long")
    joined_df = box_range_join(
        create_df(spark, rows, "key int, x long, y long"),
        boxes_df,
        ["key"],
        col("x"),
        col("y"),
    )
    assert collect_multiset(joined_df) == Counter(
        (key, x, y, x_start, x_end, y_max)
        for key, x, y in rows
        for box_key, x_start, x_end, y_max in boxes
        if None not in (x, y, x_start, x_end, y_max)
        and key == box_key
        and x_start < x <= x_end
        and y <= y_max
    )


def test_find_late_records_avoids_row_explosion_on_shared_feed(spark):
    def to_timestamp(minute):
        return datetime(2024, 1, 1) + timedelta(minutes=minute)

    # Every job's latest offset is past every row, but only three rows arrived behind a committed offset.
    commits = [
        (f"job{job}", run, 5000 * run + job, to_timestamp(5000 * run + job))
        for job in range(1000)
        for run in range(5)
    ]
    records = [(1, minute, to_timestamp(minute)) for minute in range(20_000)] + [
        (1, 5500, to_timestamp(minute)) for minute in (5600, 9000, 10_001)
    ]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "late")
    try:
        late_df = find_late_records(
            create_df(
                spark,
                [(f"job{job}", 1) for job in range(1000)],
                "job_id string, feed_id long",
            ),
            create_df(
                spark,
                commits,
                "job_id string, run_seq long, offset_value long, committed_at timestamp_ntz",
            ),
            create_df(
                spark, records, "feed_id long, ts long, arrived_at timestamp_ntz"
            ),
        )
        assert collect_multiset(late_df, "arrived_at") == {
            (to_timestamp(5600),): 100,
            (to_timestamp(9000),): 500,
            (to_timestamp(10_001),): 501,
        }
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert count_read_and_shuffled_rows(spark, "late") < 1000 * len(records) / 10
