"""Backlog of RAW files awaiting their first load or processing step.

Files are matched by name rather than path, because they are often moved before processing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Period, Rules
from dockclock.functions.clock import date_sequence, count_hour_boundaries, midnight
from dockclock.functions.figures import sla_breach_hours
from dockclock.functions.paths import basename, strip_correction_markers
from dockclock.functions.text import ColumnOrName, normalize_text
from dockclock.operators.skew import equi_join
from dockclock.operators.staging import processing_steps, raw_scans
from dockclock.sources.scratch import stage

TRACKING_KEY = ["tenant", "name"]


def tracking_name(path: ColumnOrName, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the normalized name used to match a file across folders and manual corrections."""
    return strip_correction_markers(basename(normalize_text(path)), rules).alias("name")


def get_raw_arrivals(
    file_inventory: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per RAW path, with its tracking ``name`` and earliest arrival time."""
    return (
        raw_scans(file_inventory, rules)
        .groupBy("tenant", "path")
        .agg(F.min("created_at").alias("arrived_at"))
        .select("*", tracking_name("path", rules))
    )


def get_load_clearing_events(
    load_log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``(tenant, name, cleared_at)`` for each finished load attempt."""
    finished_loads = load_log.filter("file_name IS NOT NULL AND load_end IS NOT NULL")
    name = tracking_name("file_name", rules)
    return finished_loads.select("tenant", name, F.col("load_end").alias("cleared_at"))


def get_clearing_events(
    load_log: DataFrame, step_log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``(tenant, name, cleared_at)`` for each finished load and started processing step."""
    started_steps = processing_steps(step_log, rules).dropna(
        subset=["in_name", "started_at"]
    )
    step_events = started_steps.select(
        "tenant", tracking_name("in_name", rules), "started_at"
    )
    return get_load_clearing_events(load_log, rules).union(step_events)


def with_first_cleared_at(arrivals: DataFrame, clearing_events: DataFrame) -> DataFrame:
    """Add ``cleared_at``: the earliest clearing time for the file's name, or null if none."""
    earliest = clearing_events.groupBy(*TRACKING_KEY).agg(
        F.min("cleared_at").alias("cleared_at")
    )
    return equi_join(arrivals, earliest, TRACKING_KEY, "left")


def unloaded_backlog(
    files: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return files pending at 00:00 on ``as_of``, with their age and any later clearing time."""
    cutoff = midnight(as_of)
    is_pending = F.isnull("cleared_at") | (F.col("cleared_at") >= cutoff)
    age_hours = count_hour_boundaries("arrived_at", cutoff)
    return files.filter((F.col("arrived_at") < cutoff) & is_pending).select(
        "tenant",
        "path",
        "arrived_at",
        age_hours.alias("age_hours"),
        (age_hours >= sla_breach_hours(rules.default_target_days)).alias("overdue"),
        "cleared_at",
    )


def daily_backlog(files: DataFrame, period: Period) -> DataFrame:
    """Count arrived, cleared and pending files per tenant and day, including inactive days."""
    day_key = ["tenant", "calendar_date"]
    arrived_on = F.to_date("arrived_at")
    cleared_on = F.when(
        F.isnotnull("cleared_at"), F.to_date(F.greatest("cleared_at", "arrived_at"))
    )
    event_dates = F.posexplode(F.array(arrived_on, cleared_on)).alias(
        "leg", "calendar_date"
    )
    daily_counts = stage(
        files.select("tenant", event_dates)
        .groupBy(*day_key)
        .agg(
            F.expr("count_if(leg = 0) AS n_arrived"),
            F.expr("count_if(leg = 1) AS n_cleared"),
        )
    )
    tenants = daily_counts.select("tenant").distinct()
    date_spine = tenants.select(
        "tenant", F.explode(date_sequence(period)), F.lit(0), F.lit(0)
    )
    running_window = Window.partitionBy("tenant").orderBy("calendar_date")
    return (
        daily_counts.filter(F.isnotnull("calendar_date"))
        .union(date_spine)
        .groupBy(*day_key)
        .agg(
            F.sum("n_arrived").alias("n_arrived"), F.sum("n_cleared").alias("n_cleared")
        )
        .withColumn(
            "n_waiting",
            F.sum(F.col("n_arrived") - F.col("n_cleared")).over(running_window),
        )
        .filter(F.col("calendar_date").between(period.first_day, period.last_day))
    )
