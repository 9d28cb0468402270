"""Pre-load latency: dwell times between zones and delays between processing steps."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.functions.clock import elapsed_seconds
from dockclock.functions.text import normalize_text
from dockclock.keys import FILE_KEY
from dockclock.operators.ordered import max_before, with_running_aggregates
from dockclock.operators.quantiles import with_cumulative_counts, quantile, count_by
from dockclock.operators.skew import find_hot_keys
from dockclock.operators.staging import (
    FTP,
    RAW,
    SPLIT,
    processing_steps,
    with_step_paths,
)
from dockclock.sources.scratch import stage

ZONE_ORDER = (FTP, RAW, SPLIT)


def zone_dwell(file_inventory: DataFrame) -> DataFrame:
    """Summarize seconds between consecutive zones per tenant, matching files by name and size."""
    group_key = ["tenant", "hop"]
    first_seen = (
        file_inventory.dropna(subset=["file_name", "file_size", "created_at"])
        .withColumn("zone", normalize_text("zone_name"))
        .groupBy("tenant", normalize_text("file_name"), "file_size")
        .agg(
            *(
                F.min(F.when(F.col("zone") == z, F.col("created_at"))).alias(z)
                for z in ZONE_ORDER
            )
        )
    )
    hops = [
        elapsed_seconds(src, dst).alias(f"{src}_to_{dst}")
        for src, dst in pairwise(ZONE_ORDER)
    ]
    durations = first_seen.unpivot("tenant", hops, "hop", "seconds").filter(
        F.isnotnull("seconds")
    )
    counts = stage(count_by(durations, *group_key, "seconds"))
    return (
        with_cumulative_counts(
            counts, group_key, "seconds", find_hot_keys(group_key, counts)
        )
        .groupBy(*group_key)
        .agg(
            F.sum("n").alias("n_files"),
            _mean_seconds().alias("mean_seconds"),
            quantile("seconds", 50).cast("double").alias("p50_seconds"),
            quantile("seconds", 95).cast("double").alias("p95_seconds"),
        )
    )


def step_handoffs(step_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize start-to-start delays between consecutive steps, per tenant and function pair.

    A step's predecessor is the last step to write its input before it started. Reads and writes are
    unioned into one timeline per path to avoid a self-join.
    """
    started_steps = processing_steps(step_log.filter(F.isnotnull("started_at")), rules)
    steps = with_step_paths(started_steps, rules).select(
        "tenant",
        normalize_text("function_name").alias("function"),
        "in_path",
        "out_path",
        "started_at",
    )
    reads = steps.distinct().selectExpr(
        "tenant", "in_path AS path", "started_at", "function", "false AS is_write"
    )
    writes = steps.groupBy("tenant", "out_path", "started_at").agg(
        F.min("function"), F.lit(True)
    )
    path_dfs = (
        steps.withColumnRenamed(column, "path") for column in ("in_path", "out_path")
    )
    timeline = with_running_aggregates(
        reads.union(writes).filter(F.isnotnull("path")),
        FILE_KEY,
        ["started_at", "is_write"],
        find_hot_keys(FILE_KEY, *path_dfs, skip_nulls=True),
        writer=max_before(
            F.when(F.col("is_write"), F.struct("started_at", "function"))
        ),
    )
    handoffs = timeline.filter("NOT is_write AND writer IS NOT NULL").select(
        "tenant",
        F.col("writer.function").alias("from_function"),
        F.col("function").alias("to_function"),
        elapsed_seconds("writer.started_at", "started_at").alias("seconds"),
        F.lit(1).alias("n"),
    )
    return handoffs.groupBy("tenant", "from_function", "to_function").agg(
        F.sum("n").alias("n_handoffs"),
        _mean_seconds().alias("mean_seconds"),
        F.max("seconds").cast("double").alias("max_seconds"),
    )


def _mean_seconds() -> Column:
    """Compute the weighted mean, summing as decimals so the result is independent of row order."""
    return F.sum(F.col("seconds") * F.col("n")).cast("double") / F.sum("n")
