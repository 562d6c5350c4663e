"""Forecast each feed's row count for an upcoming week."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit

from tidemark.functions.times import WEEK, epoch_seconds, datetime_to_seconds
from tidemark.storage.scratch import materialize

_SMOOTHING_WEEKS = 5
_BACKTEST_WEEKS = 3
_DECAYS = (0.2, 0.35, 0.5, 0.65, 0.8)


def forecast_arrivals(df: DataFrame, week_start: datetime) -> DataFrame:
    """Forecast each feed's row count for the week beginning at `week_start`.

    Returns `last_week_rows`, `actual_rows` and `forecast_rows` per feed.

    Each feed's share of all arrivals is exponentially smoothed over recent weeks and multiplied by
    the previous week's total. This reduces noise in small feeds without lagging behind a trend or
    repeating an earlier spike common to all feeds. The decay factor with the lowest backtest error
    is used. Only rows that arrived before `week_start` affect the forecast.
    """
    weeks = range(_SMOOTHING_WEEKS + _BACKTEST_WEEKS + 1)
    # Week 0 is the forecast week, week 1 is the week before it, and so on.
    seconds_since_start = epoch_seconds(col("arrived_at")) - datetime_to_seconds(
        week_start
    )
    arrivals = df.select("feed_id", (-floor(seconds_since_start / WEEK)).alias("week"))
    counts = arrivals.groupBy("feed_id").agg(
        F.max("week").alias("oldest"),
        *(count_if(col("week") == week).alias(f"week_{week}") for week in weeks),
    )
    history = materialize(
        counts.where(col("oldest") >= 1),
        **{f"week_{week}": F.sum(_rows(week)) for week in weeks},
    )
    totals = [history.measures[f"week_{week}"] or 0 for week in weeks]
    errors = history.rows.agg(
        *(_backtest_error(decay, totals) for decay in _DECAYS)
    ).first()
    _, best_decay = min(zip((error or 0 for error in errors), _DECAYS))
    return history.rows.select(
        "feed_id",
        _rows(1).alias("last_week_rows"),
        _rows(0).alias("actual_rows"),
        _forecast(0, best_decay, totals).alias("forecast_rows"),
    )


def _rows(week: int) -> Column:
    return col(f"week_{week}")


def _forecast(target_week: int, decay: float, totals: Sequence[int]) -> Column:
    """Forecast `target_week` from the preceding weeks, skipping weeks with no arrivals."""
    prior_weeks = range(target_week + 1, target_week + 1 + _SMOOTHING_WEEKS)
    weights = {
        week: decay ** (week - target_week) for week in prior_weeks if totals[week]
    }
    scale = totals[target_week + 1] / (sum(weights.values()) or 1)
    terms = (
        _rows(week) * (scale * weight / totals[week])
        for week, weight in weights.items()
    )
    return sum(terms, lit(0.0))


def _backtest_error(decay: float, totals: Sequence[int]) -> Column:
    test_weeks = range(1, _BACKTEST_WEEKS + 1)
    return F.sum(
        sum(F.abs(_rows(week) - _forecast(week, decay, totals)) for week in test_weeks)
    )
