"""Detect delivery anomalies: redelivered files, size outliers and missed deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.functions.clock import count_day_boundaries, midnight
from dockclock.functions.paths import canonical_path
from dockclock.functions.text import normalize_text
from dockclock.keys import DATASET_KEY, FILE_KEY
from dockclock.operators.catalog import get_unambiguous_schedules
from dockclock.operators.ordered import max_before, with_running_aggregates, sum_before
from dockclock.operators.quantiles import with_cumulative_counts, count_by, twice_median
from dockclock.operators.skew import equi_join, find_hot_keys
from dockclock.operators.staging import RAW, filter_zone, raw_scans
from dockclock.sources.scratch import stage

# Maximum number of days between deliveries for each regular schedule.
INTERVAL_DAYS = {"daily": 1, "weekly": 7, "biweekly": 14, "monthly": 31}


def redelivered_files(
    file_inventory: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return repeat deliveries to each RAW path. A size change indicates a correction."""
    scans = raw_scans(file_inventory, rules)
    deliveries = scans.groupBy(*FILE_KEY, "created_at").agg(
        F.max("file_size").alias("file_size")
    )
    numbered = with_running_aggregates(
        deliveries,
        FILE_KEY,
        ["created_at"],
        find_hot_keys(FILE_KEY, scans),
        n_earlier=sum_before(F.lit(1)),
        previous=max_before(F.struct("created_at", "file_size")),
    )
    return numbered.filter("n_earlier > 0").selectExpr(
        *FILE_KEY,
        "created_at",
        "n_earlier + 1 AS delivery_no",
        "previous.created_at AS previous_created_at",
        "file_size",
        "file_size - previous.file_size AS size_change",
    )


def size_outliers(
    file_inventory: DataFrame,
    rules: Rules = DEFAULT_RULES,
    factor: int = 10,
    min_files: int = 10,
) -> DataFrame:
    """Find RAW files over ``factor`` times larger or smaller than their folder and type median."""
    group_keys = ["tenant", "folder", "file_ext"]
    scans = (
        filter_zone(file_inventory, RAW)
        .filter("file_size >= 0")
        .dropna(subset=["folder", "file_ext", "path"])
        .select(
            "tenant",
            canonical_path("folder", rules).alias("folder"),
            normalize_text("file_ext").alias("file_ext"),
            canonical_path("path", rules).alias("path"),
            "file_size",
        )
    )
    files = stage(
        scans.groupBy(*group_keys, "path").agg(F.max("file_size").alias("file_size"))
    )
    medians = (
        with_cumulative_counts(
            count_by(files, *group_keys, "file_size"),
            group_keys,
            "file_size",
            find_hot_keys(group_keys, files),
        )
        .filter(F.col("n_total") >= min_files)
        .groupBy(*group_keys)
        .agg((twice_median("file_size") / 2).alias("median_size"))
    )
    size = F.col("file_size").cast("decimal(20,0)")
    median = F.col("median_size")
    outlier_kind = F.when(size * factor < median, "small").when(
        size > median * factor, "large"
    )
    return (
        equi_join(files, medians, group_keys)
        .withColumns({"median_size": median.cast("double"), "kind": outlier_kind})
        .filter(F.isnotnull("kind"))
    )


def run_days(job_log: DataFrame) -> DataFrame:
    """Return each dataset's distinct job start dates as ``run_day``."""
    return (
        job_log.select(*DATASET_KEY, F.to_date("started_at").alias("run_day"))
        .dropna()
        .distinct()
    )


def missed_deliveries(
    datasets: DataFrame,
    job_log: DataFrame,
    cutoff_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find gaps between load jobs that exceed a dataset's interval plus the default target.

    Gaps still open on ``cutoff_date`` have no ``next_run``. Datasets that never ran have no dates.
    """
    interval = F.coalesce(
        *(
            F.when(F.col("schedule") == name, days)
            for name, days in INTERVAL_DAYS.items()
        )
    )
    scheduled = get_unambiguous_schedules(datasets).filter(interval.isNotNull())
    run_dates = run_days(job_log.filter(F.col("started_at") < midnight(cutoff_date)))
    next_run = F.lead("run_day").over(
        Window.partitionBy(*DATASET_KEY).orderBy("run_day")
    )
    gap_days = count_day_boundaries(
        "last_run", F.coalesce("next_run", F.lit(cutoff_date))
    )
    return (
        scheduled.join(run_dates, DATASET_KEY, "left")
        .select(*DATASET_KEY, "run_day", "schedule", next_run.alias("next_run"))
        .withColumnRenamed("run_day", "last_run")
        .withColumn("gap_days", gap_days)
        .filter(
            F.isnull("last_run")
            | (F.col("gap_days") > interval + rules.default_target_days)
        )
    )
