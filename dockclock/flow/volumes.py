"""Dashboard metrics over the full history, computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Period, Rules
from dockclock.flow.loading import get_started_attempts
from dockclock.functions.clock import elapsed_seconds
from dockclock.functions.paths import canonical_path

PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# A sketch keeps 2**13 hashes (64 KB): exact up to that many files, 1.1% standard error beyond.
SKETCH_SIZE_BITS = 13


def approx_load_percentiles(load_log: DataFrame) -> DataFrame:
    """Estimate run time percentiles per tenant, plus an overall rollup row with a null tenant."""
    seconds = elapsed_seconds("load_start", "load_end").cast("double")
    estimates = F.percentile_approx(
        "seconds", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        load_log.filter("load_end >= load_start")
        .select("tenant", seconds.alias("seconds"))
        .rollup("tenant")
        .agg(
            F.count("*").alias("n_attempts"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
        .filter("n_attempts > 0")
    )


def daily_file_sketches(load_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the attempt count and a theta sketch of attempted paths, per tenant and day.

    Unlike HyperLogLog, a theta sketch gives an estimate that is independent of row order.
    """
    return (
        get_started_attempts(load_log, rules)
        .groupBy("tenant", F.to_date("load_start").alias("calendar_date"))
        .agg(
            F.count("*").alias("n_attempts"),
            F.theta_sketch_agg(F.xxhash64("path"), SKETCH_SIZE_BITS).alias("paths"),
        )
    )


def trailing_distinct_files(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct files for each date with a sketch, and over its trailing ``days`` days."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy("tenant", F.date_add("calendar_date", "age").alias("calendar_date"))
        .agg(
            F.sum(F.when(is_current_day, F.col("n_attempts"))).alias("n_attempts"),
            _estimate_distinct_count(F.when(is_current_day, F.col("paths"))).alias(
                "files_day"
            ),
            _estimate_distinct_count(F.col("paths")).alias(f"files_{days}_days"),
        )
        .filter(F.isnotnull("n_attempts"))
    )


def estimate_distinct_files(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate distinct files per tenant over any date range without rescanning the log."""
    in_range = sketches.filter(
        F.col("calendar_date").between(period.first_day, period.last_day)
    )
    return in_range.groupBy("tenant").agg(
        _estimate_distinct_count(F.col("paths")).alias("n_files")
    )


def _estimate_distinct_count(sketches: Column) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg(sketches, SKETCH_SIZE_BITS))


def heavy_folders(
    file_inventory: DataFrame, rules: Rules = DEFAULT_RULES, min_pct: int = 1
) -> DataFrame:
    """Return folders that account for at least ``min_pct`` percent of their tenant's inventory.

    Partial aggregation per folder already reduces shuffle volume as much as a sketch would, so
    ``estimated_rows`` happens to be exact.
    """
    with_folder = file_inventory.filter(F.isnotnull("folder"))
    folders = with_folder.groupBy(
        "tenant", canonical_path("folder", rules).alias("folder")
    ).agg(F.count("*").alias("estimated_rows"))
    totals = folders.groupBy("tenant").agg(F.sum("estimated_rows").alias("tenant_rows"))
    return (
        folders.join(totals, "tenant")
        .filter(F.col("estimated_rows") * 100 >= F.col("tenant_rows") * min_pct)
        .select("tenant", "folder", "tenant_rows", "estimated_rows")
    )
