"""Filter the four source logs to a period and normalize their paths."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Period, Rules
from dockclock.functions.clock import landed_at, midnight
from dockclock.functions.paths import canonical_path, join_path, longer_name
from dockclock.functions.text import normalize_text, is_not_in_normalized

# Normalized names of the zones that a file passes through.
FTP, RAW, SPLIT = "ftp", "raw", "split"

LOAD_KEY = ["tenant", "path", "file_size", "source_file_name"]


def in_period(
    time_column: str, period: Period, rules: Rules, lookback_days: int = 0
) -> Column:
    """Return whether a timestamp is between the lookback start and the period's cutoff."""
    timestamp = F.col(time_column)
    on_or_after_start = timestamp >= midnight(period.lookback(lookback_days))
    if rules.include_last_day:
        return on_or_after_start & (timestamp < midnight(period.day_after))
    return on_or_after_start & (timestamp <= midnight(period.last_day))


def filter_zone(file_inventory: DataFrame, zone: str) -> DataFrame:
    """Return the inventory rows whose normalized zone name equals ``zone``."""
    return file_inventory.filter(normalize_text("zone_name") == zone)


def raw_scans(file_inventory: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return RAW scans of any date that have a creation time and a path, with canonical paths."""
    valid_scans = filter_zone(file_inventory, RAW).filter(
        "path IS NOT NULL AND created_at IS NOT NULL"
    )
    return valid_scans.withColumn("path", canonical_path("path", rules))


def prepare_inventory(
    file_inventory: DataFrame, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return scans of files created in the period or its lookback window, with landing times."""
    in_window = in_period("created_at", period, rules, rules.inventory_lookback_days)
    return file_inventory.filter(in_window).select(
        "tenant",
        "inventory_id",
        normalize_text("zone_name").alias("zone_name"),
        canonical_path("path", rules).alias("path"),
        canonical_path("folder", rules).alias("folder"),
        normalize_text("file_name").alias("file_name"),
        "file_size",
        "created_at",
        "modified_at",
        landed_at("created_at", "modified_at", rules).alias("landed_at"),
    )


def zone_twins(inventory: DataFrame) -> DataFrame:
    """Find files with the same name and size in RAW and SPLIT, with their first landing per zone.

    Such a file was moved without a step being logged, so its RAW landing is its true arrival.
    """
    first_landings = [
        F.min(F.when(F.col("zone_name") == zone, F.col("landed_at"))).alias(
            f"{zone}_landed_at"
        )
        for zone in (RAW, SPLIT, FTP)
    ]
    return (
        inventory.groupBy("tenant", "file_name", "file_size")
        .agg(*first_landings, F.count("*").alias("n_rows"))
        .dropna(subset=["raw_landed_at", "split_landed_at"])
    )


def load_attempts(load_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the load attempts that have a file name, adding the file's canonical ``path``."""
    path = canonical_path(longer_name("source_file_name", "file_name"), rules)
    return load_log.filter(F.isnotnull("file_name")).withColumn("path", path)


def attempt_failed() -> Column:
    """Return whether an attempt never ended or wrote no records. A null count is not a failure."""
    return F.isnull("load_end") | F.col("records_written").eqNullSafe(0)


def loads_in_period(
    load_log: DataFrame, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the attempts that started in the period, regardless of when they ended."""
    return load_log.filter(in_period("load_start", period, rules))


def exclude_paths(attempts: DataFrame, substrings: Iterable[str]) -> DataFrame:
    """Drop the attempts whose path contains any of the substrings."""
    for substring in substrings:
        attempts = attempts.filter(~F.col("path").contains(substring.lower()))
    return attempts


def attempts_as_loads(load_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Project attempts to the load schema, excluding paths that are no longer in service."""
    return exclude_paths(load_attempts(load_log, rules), rules.excluded_words).select(
        "tenant",
        "path",
        "file_size",
        normalize_text("source_file_name").alias("source_file_name"),
        normalize_text("map_name").alias("map_name"),
        "records_written",
        "load_start",
        "load_end",
        F.col("load_start").alias("last_start"),
    )


def collapse_loads(loads: DataFrame, *more: Column) -> DataFrame:
    """Aggregate to one row per file.

    Row order and duplicates have no effect, so the result can be aggregated again.
    """
    return loads.groupBy(*LOAD_KEY).agg(
        F.min("map_name").alias("map_name"),
        F.max("records_written").alias("records_written"),
        F.min("load_start").alias("load_start"),
        F.min("load_end").alias("load_end"),
        F.max("last_start").alias("last_start"),
        *more,
    )


def dedupe_loads(
    load_log: DataFrame, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate the period's load attempts to one row per file."""
    attempts = attempts_as_loads(loads_in_period(load_log, period, rules), rules)
    return collapse_loads(attempts).drop("last_start")


def with_step_paths(step_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the canonical ``in_path`` and ``out_path`` of each step to the step log."""
    return step_log.withColumns(
        {
            "in_path": canonical_path(join_path("in_folder", "in_name"), rules),
            "out_path": canonical_path(join_path("out_folder", "out_name"), rules),
        }
    )


def processing_steps(step_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the steps known to have processed a file rather than only listed it."""
    return step_log.filter(
        is_not_in_normalized("function_name", rules.listing_functions)
    )


def prepare_steps(
    step_log: DataFrame, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return processing steps since the lookback start, as edges from input to output path."""
    is_recent = F.col("started_at") > midnight(
        period.lookback(rules.step_lookback_days)
    )
    return with_step_paths(
        processing_steps(step_log.filter(is_recent), rules), rules
    ).select(
        "tenant",
        "dataset_id",
        normalize_text("function_name").alias("function_name"),
        normalize_text("in_name").alias("in_name"),
        "in_path",
        "out_path",
        "in_created_at",
        "in_size",
    )


def prepare_jobs(
    job_log: DataFrame, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the dataset and loaded path of each load job since the lookback start."""
    is_recent = F.col("started_at") > midnight(period.lookback(rules.job_lookback_days))
    return job_log.filter(
        is_recent & is_not_in_normalized("function_name", rules.ignored_job_functions)
    ).select(
        "tenant",
        "dataset_id",
        canonical_path(join_path("log_folder", "loaded_file"), rules).alias("path"),
    )
