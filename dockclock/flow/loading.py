"""Load metrics: retries, wait and run times, and concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.functions.clock import elapsed_seconds, midnight
from dockclock.functions.paths import canonical_path
from dockclock.keys import FILE_KEY
from dockclock.operators.ordered import max_before, with_running_aggregates, sum_before
from dockclock.operators.skew import equi_join, find_hot_keys
from dockclock.operators.staging import attempt_failed, load_attempts
from dockclock.sources.scratch import stage


def get_started_attempts(
    load_log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return attempts from any date that have a file name and start time, with their ``path``."""
    return load_attempts(load_log.filter(F.isnotnull("load_start")), rules)


def load_retries(load_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return attempt counts and recovery time for each file with a failed attempt."""
    attempts = get_started_attempts(load_log, rules)
    failures = stage(
        attempts.filter(attempt_failed())
        .distinct()
        .groupBy(*FILE_KEY)
        .agg(F.count("*").alias("n_failed"), F.min("load_start").alias("first_failure"))
    )
    recovered_at = F.when(F.expr("load_start > first_failure"), F.col("load_end"))
    successes = (
        equi_join(attempts.filter(~attempt_failed()), failures, FILE_KEY)
        .distinct()
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("n_succeeded"), F.min(recovered_at).alias("recovered_at")
        )
    )
    return failures.join(successes, FILE_KEY, "left").select(
        *FILE_KEY,
        F.expr("n_failed + coalesce(n_succeeded, 0) AS n_attempts"),
        "n_failed",
        "first_failure",
        "recovered_at",
        elapsed_seconds("first_failure", "recovered_at")
        .cast("double")
        .alias("recovery_seconds"),
    )


def wait_and_run_times(
    load_log: DataFrame, file_inventory: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each attempt's run time and its wait since the latest delivery as of its start.

    Deliveries and attempts are unioned into one timeline per path to avoid a many-to-many join.
    """
    attempts = get_started_attempts(load_log, rules).select(
        *FILE_KEY, "load_start", "load_end"
    )
    deliveries = file_inventory.filter(
        "path IS NOT NULL AND created_at IS NOT NULL"
    ).select("tenant", canonical_path("path", rules).alias("path"), "created_at")
    events = attempts.unionByName(deliveries, allowMissingColumns=True)
    merged = events.groupBy(
        *FILE_KEY, F.coalesce("load_start", "created_at").alias("moment")
    ).agg(
        *(
            F.min(column).alias(column)
            for column in ("load_start", "load_end", "created_at")
        )
    )
    timeline = with_running_aggregates(
        merged,
        FILE_KEY,
        ["moment"],
        find_hot_keys(FILE_KEY, events),
        delivered_at=max_before("created_at"),
    )
    arrived_at = F.coalesce("created_at", "delivered_at")
    return timeline.filter(F.isnotnull("load_start")).select(
        *FILE_KEY,
        "load_start",
        "load_end",
        arrived_at.alias("arrived_at"),
        elapsed_seconds(arrived_at, "load_start").cast("double").alias("wait_seconds"),
        elapsed_seconds("load_start", "load_end").cast("double").alias("run_seconds"),
    )


def peak_load_concurrency(load_log: DataFrame) -> DataFrame:
    """Compute peak concurrent loads and the time with any load running, per tenant and day.

    Loads are split at midnight; a sweep line over each day's starts and ends counts active loads.
    """
    day_key = ["tenant", "calendar_date"]
    runs = load_log.filter("load_end > load_start")
    boundary_events = F.array(
        F.struct(F.col("begins").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("ends").alias("moment"), F.lit(-1).alias("change")),
    )
    deltas = (
        _split_runs_by_day(runs.distinct())
        .select(*day_key, F.inline(boundary_events))
        .groupBy(*day_key, "moment")
        .agg(F.sum("change").alias("change"))
    )
    hot_keys = find_hot_keys(day_key, _split_runs_by_day(runs))
    timeline = with_running_aggregates(
        deltas, day_key, ["moment"], hot_keys, before=sum_before("change")
    )

    active_loads = F.col("before") + F.col("change")
    # Total busy time is the sum of the busy intervals' end times minus their start times.
    sign = F.when(active_loads == 0, 1).when(F.col("before") == 0, -1)
    time_of_day = elapsed_seconds(midnight("calendar_date"), "moment")
    return timeline.groupBy(*day_key).agg(
        F.max(active_loads).alias("peak_loads"),
        F.min_by("moment", F.struct(-active_loads, "moment")).alias("peak_at"),
        F.sum(sign * time_of_day).cast("double").alias("busy_seconds"),
    )


def _split_runs_by_day(runs: DataFrame) -> DataFrame:
    run_dates = F.sequence(F.to_date("load_start"), F.to_date("load_end"))
    return (
        runs.withColumn("calendar_date", F.explode(run_dates))
        .select(
            "tenant",
            "calendar_date",
            F.greatest("load_start", midnight("calendar_date")).alias("begins"),
            F.least("load_end", midnight(F.date_add("calendar_date", 1))).alias("ends"),
        )
        .filter("ends > begins")
    )


def month_end_loads(
    load_log: DataFrame, file_inventory: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count files affected by month boundaries, per tenant and month of first attempt.

    These files arrived in an earlier month, arrived before the lookback window (so have no arrival
    time in the report), or started after the 00:00 cutoff on the last day (so are in no report).
    """
    attempts = get_started_attempts(load_log, rules)
    first_attempts = attempts.groupBy(*FILE_KEY).agg(F.min("load_start").alias("start"))
    arrivals = file_inventory.groupBy(
        "tenant", canonical_path("path", rules).alias("path")
    ).agg(F.min("created_at").alias("arrival"))
    cutoff = midnight(F.last_day("month_start"))
    lookback_start = F.date_sub("month_start", rules.inventory_lookback_days)
    return (
        first_attempts.join(arrivals, FILE_KEY, "left")
        .withColumn("month_start", F.trunc(F.to_date("start"), "month"))
        .groupBy("tenant", "month_start")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("arrival") < midnight("month_start")).alias(
                "n_carried_over"
            ),
            F.count_if(F.col("arrival") < midnight(lookback_start)).alias(
                "n_beyond_lookback"
            ),
            F.count_if(F.col("start") > cutoff).alias("n_after_cutoff"),
        )
    )
