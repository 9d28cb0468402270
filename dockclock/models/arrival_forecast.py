"""Forecast each tenant's daily RAW arrivals.

A tenant's arrivals are the sum of its feeds, and each feed (a landing folder) has its own
seasonality. The seasonal cycle with the lowest leave-one-out error is selected per feed. The feed's
forecast is its historical mean at the same position in that cycle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Period, Rules
from dockclock.functions.clock import date_sequence, midnight
from dockclock.functions.paths import canonical_path
from dockclock.models.training import save_quality_report, round_score
from dockclock.operators.quantiles import count_by
from dockclock.operators.staging import RAW, filter_zone
from dockclock.sources.schemas import DATE, INT, TEXT, schema_of, small_frame
from dockclock.sources.scratch import stage
from dockclock.sources.store import Store

FEED_KEY = ["tenant", "folder"]
DAY_KEY = ["tenant", "calendar_date"]

# Candidate seasonal cycles; each maps a date to its position in the cycle.
CYCLES: dict[str, Callable[[date], int]] = {
    "day": lambda day: 0,
    "week": date.weekday,
    "fortnight": lambda day: day.toordinal() % 14,
    "month": lambda day: day.day,
}
CALENDAR_SCHEMA = schema_of(calendar_date=DATE, cycle=TEXT, point=INT, n_days=INT)


def daily_arrivals(
    file_inventory: DataFrame, until: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the RAW scans created before ``until`` per feed and creation date, as ``n``."""
    return count_by(
        filter_zone(file_inventory, RAW).filter(F.col("created_at") < midnight(until)),
        "tenant",
        F.coalesce(canonical_path("folder", rules), F.lit("")).alias("folder"),
        F.to_date("created_at").alias("calendar_date"),
    )


def forecast_feeds(arrivals: DataFrame, history: Period, horizon: Period) -> DataFrame:
    """Return ``forecast_rows`` per feed for each day of the horizon with expected arrivals."""
    spark = arrivals.sparkSession
    past, future = (
        F.broadcast(_build_calendar(spark, period)) for period in (history, horizon)
    )
    n = F.col("n").cast("double")
    n_days = F.col("n_days")
    # The leave-one-out residual is the in-sample residual scaled by n_days / (n_days - 1).
    loo_factor = F.try_divide(n_days, n_days - 1)
    squared_error = F.sum(n * n) - F.pow(F.sum(n), 2) / n_days
    seasonal_stats = (
        arrivals.join(past, "calendar_date")
        .groupBy(*FEED_KEY, "cycle", "point", "n_days")
        .agg(
            (F.sum(n) / n_days).alias("forecast_rows"),
            F.coalesce(squared_error * loo_factor * loo_factor, F.sum(n * n)).alias(
                "error"
            ),
        )
    )
    # The collected list is bounded: a cycle has at most 31 positions.
    cycles = seasonal_stats.groupBy(*FEED_KEY, "cycle").agg(
        round_score(F.sum("error")).alias("error"),
        F.collect_list(F.struct("cycle", "point", "forecast_rows")).alias("points"),
    )
    best_cycles = cycles.groupBy(*FEED_KEY).agg(
        F.min_by("points", F.struct("error", "cycle")).alias("points")
    )
    return (
        best_cycles.select(*FEED_KEY, F.inline("points"))
        .join(future, ["cycle", "point"])
        .select(*FEED_KEY, "calendar_date", "forecast_rows")
    )


def _build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Return each day's position in each cycle, with the period's day count at that position."""
    days = [period.first_day + timedelta(days=n) for n in range(period.n_days)]
    rows = [
        (day, cycle, get_position(day))
        for day in days
        for cycle, get_position in CYCLES.items()
    ]
    day_counts = Counter((cycle, position) for _, cycle, position in rows)
    return small_frame(
        spark, CALENDAR_SCHEMA, [(*row, day_counts[row[1:]]) for row in rows]
    )


def forecast_daily_arrivals(
    file_inventory: DataFrame,
    history: Period,
    store: Store,
    rules: Rules = DEFAULT_RULES,
    days_ahead: int = 14,
) -> DataFrame:
    """Forecast the days after ``history`` for every tenant seen by then, alongside actual counts.

    The quality report compares the forecast with a baseline of each tenant's daily mean.
    """
    horizon = Period(history.day_after, history.last_day + timedelta(days=days_ahead))
    arrivals = stage(daily_arrivals(file_inventory, horizon.day_after, rules))
    in_history = F.col("calendar_date") >= history.first_day
    baseline = F.sum(F.col("n") * in_history.cast("int")) / history.n_days
    date_spine = (
        arrivals.filter(F.col("calendar_date") <= history.last_day)
        .groupBy("tenant")
        .agg(baseline.alias("baseline_rows"))
        .withColumn("calendar_date", F.explode(date_sequence(horizon)))
    )
    actual = arrivals.groupBy(*DAY_KEY).agg(F.sum("n").alias("actual_rows"))
    predicted = (
        forecast_feeds(arrivals, history, horizon)
        .groupBy(*DAY_KEY)
        .agg(round_score(F.sum("forecast_rows")).alias("forecast_rows"))
    )
    comparison = date_spine.join(actual, DAY_KEY, "left").join(
        predicted, DAY_KEY, "left"
    )
    forecast = store.write("forecast", comparison.fillna(0))
    save_quality_report(
        store,
        forecast.agg(
            _total_absolute_error("forecast_rows").alias("model_error"),
            _total_absolute_error("baseline_rows").alias("baseline_error"),
        ),
    )
    return forecast.drop("baseline_rows")


def _total_absolute_error(forecast_col: str) -> Column:
    return F.sum(F.abs(F.col(forecast_col) - F.col("actual_rows")))
