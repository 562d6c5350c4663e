"""Test estimates against exact values and forecasts against held-out weeks."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    HIGHEST,
    LOWEST,
    collect_multiset,
    create_df,
    open_tables,
    collect_tuples,
)
from tidemark.functions.times import MAX_PLAUSIBLE_EPOCH_SECONDS, datetime_to_seconds
from tidemark.queries import backlogs, monitoring, runs
from tidemark.queries.tables import Tables
from tidemark.reports import estimates
from tidemark.reports.capacity import advise_chunk_sizes
from tidemark.reports.forecast import forecast_arrivals
from tidemark.reports.launches import RunTimeModel

WEEK_START = datetime(2024, 3, 25)


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_near_quantile(value, values, quantile) -> bool:
    num_below = sum(x < value for x in values)
    num_at_or_below = sum(x <= value for x in values)
    size = len(values)
    return (
        num_at_or_below > num_below
        and num_below <= (quantile + 0.005) * size
        and num_at_or_below >= (quantile - 0.005) * size
    )


def check_ranges(ranges, cursors):
    assert [range_no for range_no, _, _ in ranges] == list(range(1, 17))
    assert ranges[-1][1] == max(cursors)
    lower_bound = LOWEST - 1
    for range_no, upper_bound, rows_in in ranges:
        assert is_near_quantile(upper_bound, cursors, range_no / 16)
        assert rows_in == sum(lower_bound < cursor <= upper_bound for cursor in cursors)
        lower_bound = upper_bound


def test_backlog_ranges_are_balanced_and_cover_all_rows(spark, folder):
    cursors = [ts for (ts,) in collect_tuples(Tables(spark, folder).records("ts"))]
    check_ranges(
        collect_tuples(monitoring.approx_backlog_ranges(spark, folder)), cursors
    )


def test_ranges_distinguish_cursors_beyond_double_precision(spark):
    records = spark.range(50_000).select((HIGHEST - col("id")).alias("ts"))
    check_ranges(
        collect_tuples(estimates.compute_balanced_ranges(records, 16)),
        range(HIGHEST - 49_999, HIGHEST + 1),
    )
    assert estimates.compute_balanced_ranges(records.limit(0), 16).isEmpty()


def test_arrival_delay_quantiles_are_within_tolerance(spark, folder):
    delays = defaultdict(list)
    for feed_id, arrived_at, ts in collect_tuples(
        Tables(spark, folder).records("feed_id", "arrived_at", "ts")
    ):
        if 0 <= ts <= MAX_PLAUSIBLE_EPOCH_SECONDS:
            delays[feed_id].append(datetime_to_seconds(arrived_at) - ts)
    actual = collect_tuples(monitoring.approx_arrival_delays(spark, folder))
    assert {feed_id: count for feed_id, count, *_ in actual} == {
        feed_id: len(values) for feed_id, values in delays.items()
    }
    for feed_id, _, *quantiles in actual:
        for value, quantile in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert is_near_quantile(value, delays[feed_id], quantile)


def check_hot_cursors(estimated_counts, exact_counts):
    total = exact_counts.total()
    assert {ts for ts, count in exact_counts.items() if count >= 0.001 * total} <= set(
        estimated_counts
    )
    for ts, estimate in estimated_counts.items():
        assert exact_counts[ts] >= 0.0005 * total
        assert abs(estimate - exact_counts[ts]) <= 0.0005 * total


def test_frequent_cursor_counts_are_within_tolerance(spark, folder):
    exact_counts = Counter(
        ts for (ts,) in collect_tuples(Tables(spark, folder).records("ts"))
    )
    check_hot_cursors(
        dict(collect_tuples(monitoring.approx_frequent_cursors(spark, folder))),
        exact_counts,
    )


def test_finds_frequent_cursors_when_cardinality_exceeds_sketch_capacity(spark):
    cursors = [*range(200_000), *[-1] * 100_000, *[-2] * 310, *[-3] * 140]
    random.Random(0).shuffle(cursors)
    records = create_df(spark, [(ts,) for ts in cursors], "ts bigint")
    check_hot_cursors(
        dict(collect_tuples(estimates.find_frequent_cursors(records, 0.001))),
        Counter(cursors),
    )
    assert estimates.find_frequent_cursors(records.where("ts < -9"), 0.001).isEmpty()


def test_approx_pending_people_is_within_tolerance(spark, any_plan, folder):
    expected = open_tables(folder).execute(backlogs.EXACT_PENDING_PEOPLE_SQL).fetchall()
    actual = {
        job_id: counts
        for job_id, *counts in collect_tuples(
            backlogs.approx_pending_people(spark, folder)
        )
    }
    assert len(actual) == len(expected)
    for job_id, row_count, people_count in expected:
        assert actual[job_id][0] == row_count
        assert abs(actual[job_id][1] - people_count) <= 0.03 * people_count


@pytest.fixture(scope="module")
def arrivals(spark):
    """Generate ten weeks of arrivals for 1,000 slowly growing synthetic feeds; 10% stop or start midway."""
    rng, rows = np.random.default_rng(0), []
    for feed_id in range(1000):
        rate = rng.lognormal(1.5, 1)
        for week in range(-9, 1):
            is_inactive = (feed_id % 20 == 0 and week > -4) or (
                feed_id % 20 == 1 and week < -4
            )
            count = 0 if is_inactive else rng.poisson(rate * 1.02**week)
            rows += [
                (feed_id, WEEK_START + timedelta(weeks=week, hours=feed_id % 168))
            ] * count
    return create_df(spark, rows, "feed_id bigint, arrived_at timestamp_ntz")


def test_forecast_outperforms_naive_baseline(arrivals):
    results = collect_tuples(forecast_arrivals(arrivals, WEEK_START))
    assert all(forecast >= 0 for *_, forecast in results)
    baseline_error = sum(abs(last_week - actual) for _, last_week, actual, _ in results)
    assert (
        sum(abs(forecast - actual) for _, _, actual, forecast in results)
        < 0.9 * baseline_error
    )


def test_forecast_has_no_leakage_from_target_week(arrivals):
    history_df = arrivals.where("arrived_at < TIMESTAMP_NTZ '2024-03-25'")
    holdout_df, full_df = (
        forecast_arrivals(df, WEEK_START).drop("actual_rows")
        for df in (history_df, arrivals)
    )
    assert collect_multiset(holdout_df) == collect_multiset(full_df)


def test_forecast_reports_exact_weekly_counts(spark, folder):
    weekly_counts = defaultdict(Counter)
    for feed_id, arrived_at in collect_tuples(
        Tables(spark, folder)["feed_rows"], "feed_id", "arrived_at"
    ):
        weekly_counts[feed_id][(arrived_at - WEEK_START).days // 7] += 1
    expected = {
        (feed_id, counts[-1], counts[0]): 1
        for feed_id, counts in weekly_counts.items()
        if min(counts) < 0
    }
    assert (
        collect_multiset(
            monitoring.arrival_forecast(spark, folder).drop("forecast_rows")
        )
        == expected
    )


def test_chunk_size_is_derived_from_linear_run_time_model():
    assert RunTimeModel(9, 0, 10.0, 0.5, None).chunk_size_for(60) == 100
    assert RunTimeModel(9, 0, 10.0, 0.5, None).chunk_size_for(5) == 0
    assert RunTimeModel(1, 0, None, None, None).chunk_size_for(60) is None


def test_advice_accounts_for_forecast_launch_rate_and_max_chunk_size(spark):
    jobs = [
        ("fine", 1, 50),
        ("small", 1, 49),
        ("unset", 9, None),
        ("rare", 2, 10),
        ("large", 1, 101),
        ("broken", 1, 50),
    ]
    launches = [
        (job_id, WEEK_START - timedelta(days=day), outcome)
        for job_id, _, _ in jobs
        for day in [0, *range(21, 30)]
        for outcome in ["failed", None, *(["empty"] if job_id != "broken" else [])]
    ]
    advice_df = advise_chunk_sizes(
        create_df(
            spark,
            [*jobs, ("idle", 1, 5)],
            "job_id string, feed_id bigint, chunk_size int",
        ).selectExpr("*", "'csv' AS source_type", "'ts' AS cursor_column"),
        create_df(
            spark, [(1, 99.5), (2, 500.0)], "feed_id bigint, forecast_rows double"
        ),
        create_df(
            spark, launches, "job_id string, started_at timestamp_ntz, outcome string"
        ),
        WEEK_START,
        largest_chunk=100,
    )
    assert set(collect_tuples(advice_df, "job_id", "needed_chunk_size", "advice")) == {
        ("fine", 50, "keeps_up"),
        ("small", 50, "raise_chunk_size"),
        ("unset", 0, "blocked"),
        ("rare", 250, "launch_more_often"),
        ("large", 50, "lower_chunk_size"),
        ("broken", None, "failing"),
        ("idle", None, "not_scheduled"),
    }


def test_every_job_gets_advice(spark, folder):
    advice_df = monitoring.chunk_size_advice(spark, folder).dropna(subset="advice")
    assert collect_multiset(advice_df, "job_id") == collect_multiset(
        Tables(spark, folder)["extract_jobs"], "job_id"
    )


def test_large_time_budget_drains_backlog_with_increasing_chunk_sizes(spark, folder):
    cursors = sorted(
        ts for (ts,) in collect_tuples(Tables(spark, folder).records("ts"))
    )
    launches = runs.time_budget_runs(spark, folder, slot_seconds=3600).collect()
    assert (launches[-1].status, launches[-1].rows_left) == ("empty", 0)
    assert (launches[1].sized_by, launches[-1].stopped_because) == (
        "growth",
        "caught_up",
    )
    assert launches[1].chunk_size > launches[0].chunk_size
    for launch in launches:
        assert launch.rows_left == sum(ts > launch.new_offset for ts in cursors)
