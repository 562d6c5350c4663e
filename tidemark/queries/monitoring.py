"""Monitoring reports on launch history and feeds, for troubleshooting and tuning job settings."""

from __future__ import annotations

from dataclasses import astuple
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.columns import create_local_df
from tidemark.queries import shared_sql as sql
from tidemark.queries.tables import NOW, Tables, with_ts
from tidemark.reports import estimates, feeds, launches
from tidemark.reports.capacity import advise_chunk_sizes
from tidemark.reports.forecast import forecast_arrivals


def overlapping_launches(spark: SparkSession, folder: str) -> DataFrame:
    """Find launches that started while their job was still running, assuming killed launches ran for an hour."""
    return launches.find_overlapping_launches(
        Tables(spark, folder)["job_launches"], timedelta(hours=1)
    )


OVERLAPS_SQL = """
WITH spans AS (
    SELECT *, coalesce(ended_at, started_at + INTERVAL 1 HOUR) AS ends_at FROM job_launches
)
SELECT l.launch_id, l.job_id, l.started_at, count(*) AS running_launches,
       first(e.launch_id ORDER BY e.ends_at DESC, e.launch_id) AS blocker_id
FROM spans l JOIN spans e ON e.job_id = l.job_id AND e.ends_at > l.started_at
 AND (e.started_at, e.launch_id) < (l.started_at, l.launch_id)
GROUP BY ALL
"""


def launch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each job's launch counts by outcome, last success and current failure streak."""
    return launches.summarize_job_health(Tables(spark, folder)["job_launches"])


JOB_HEALTH_SQL = """
WITH judged AS (
    SELECT *, coalesce(outcome IN ('committed', 'empty'), false) AS is_good,
           row_number() OVER (PARTITION BY job_id ORDER BY started_at, launch_id) AS place
    FROM job_launches
)
SELECT job_id, count(*) AS launches, count(*) FILTER (outcome = 'committed') AS committed_launches,
       count(*) FILTER (outcome = 'empty') AS empty_launches,
       count(*) FILTER (NOT is_good) AS bad_launches,
       coalesce(sum(rows_read) FILTER (outcome = 'committed'), 0)::BIGINT AS rows_committed,
       max(started_at) FILTER (is_good) AS last_good_at,
       count(*) - coalesce(max(place) FILTER (is_good), 0) AS bad_streak,
       arg_max(error_text, place) FILTER (error_text IS NOT NULL) AS last_error
FROM judged GROUP BY job_id
"""


def run_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit run time as fixed overhead plus per-row cost, training on pre-March launches and testing on the rest."""
    model = launches.fit_run_time(
        Tables(spark, folder)["job_launches"], datetime(2024, 3, 1)
    )
    return create_local_df(
        spark,
        [astuple(model)],
        "train_launches bigint, test_launches bigint, base_seconds double, seconds_per_row double, "
        "test_mae double",
    )


RUN_TIME_REGRESSION_SQL = """
WITH usable AS (
    SELECT rows_read, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds,
           started_at < TIMESTAMP '2024-03-01' AS trains
    FROM job_launches WHERE outcome = 'committed' AND rows_read IS NOT NULL AND ended_at >= started_at
),
line AS (
    SELECT if(count(DISTINCT rows_read) > 1, regr_intercept(seconds, rows_read), NULL) AS base,
           if(count(DISTINCT rows_read) > 1, regr_slope(seconds, rows_read), NULL) AS slope
    FROM usable WHERE trains
)
SELECT (SELECT count(*) FROM usable WHERE trains) AS train_launches,
       (SELECT count(*) FROM usable WHERE NOT trains) AS test_launches,
       base AS base_seconds, slope AS seconds_per_row,
       (SELECT avg(abs(seconds - base - slope * rows_read)) FROM usable WHERE NOT trains) AS test_mae
FROM line
"""


def cursor_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feed's cursor: invalid values, range, ties and future-dated values."""
    return feeds.profile_cursors(
        with_ts(Tables(spark, folder)["feed_rows"]), "ts_text", NOW
    )


CURSOR_PROFILES_SQL = f"""
WITH {sql.RECORDS},
tied AS (SELECT *, if(ts IS NULL, 0, count(*) OVER (PARTITION BY feed_id, ts)) AS tie FROM parsed)
SELECT feed_id, count(*) AS row_count, count(*) - count(ts) AS invalid_rows, min(ts) AS min_cursor,
       max(ts) AS max_cursor, count(DISTINCT ts) AS distinct_cursors, max(tie) AS largest_tie,
       first(ts ORDER BY tie DESC, ts) AS largest_tie_cursor,
       count(*) FILTER (ts > {NOW}) AS future_rows,
       count(DISTINCT length(ts_text)) FILTER (ts IS NOT NULL) > 1 AS mixed_width
FROM tied GROUP BY feed_id
"""


def out_of_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far arriving rows lag each feed's high watermark, to choose a lookback window or delay."""
    return feeds.summarize_out_of_order_rows(
        Tables(spark, folder).records("feed_id", "arrived_at", "ts")
    )


ARRIVAL_LAGS_SQL = f"""
WITH {sql.RECORDS},
lags AS (
    SELECT feed_id, max(ts) OVER (PARTITION BY feed_id ORDER BY epoch_us(arrived_at)
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts AS lag
    FROM records WHERE ts BETWEEN 0 AND epoch(date_trunc('second', arrived_at))
)
SELECT feed_id, count(*) AS row_count, count(*) FILTER (lag >= 0) AS behind_rows,
       count(*) FILTER (lag > 3600) AS over_hour, count(*) FILTER (lag > 86400) AS over_day,
       count(*) FILTER (lag > 604800) AS over_week, max(lag) FILTER (lag >= 0) AS max_lag
FROM lags GROUP BY feed_id
"""


def approx_backlog_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 16 cursor ranges with roughly equal row counts, to parallelize a large initial load."""
    return estimates.compute_balanced_ranges(Tables(spark, folder).records("ts"), 16)


def approx_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each feed's median, p90 and p99 delay between cursor time and arrival time."""
    return estimates.estimate_arrival_delays(
        Tables(spark, folder).records("feed_id", "arrived_at", "ts")
    )


def approx_frequent_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Find cursor values shared by at least 0.1% of rows, which can cause oversized chunks."""
    return estimates.find_frequent_cursors(Tables(spark, folder).records("ts"), 0.001)


def arrival_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's forecast and actual arrivals for the week starting March 25."""
    return forecast_arrivals(Tables(spark, folder)["feed_rows"], datetime(2024, 3, 25))


def chunk_size_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which jobs will fall behind in the week starting March 25, given a five-minute budget per launch."""
    tables = Tables(spark, folder)
    week_start = datetime(2024, 3, 25)
    launch_history = tables["job_launches"]
    max_chunk_size = launches.fit_run_time(launch_history, week_start).chunk_size_for(
        300
    )
    forecast = forecast_arrivals(tables["feed_rows"], week_start)
    return advise_chunk_sizes(
        tables["extract_jobs"], forecast, launch_history, week_start, max_chunk_size
    )
