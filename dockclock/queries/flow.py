"""Operational queries over the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockclock.config import DEFAULT_SETTINGS, Settings
from dockclock.flow import ancestry, backlog, loading, movement, volumes
from dockclock.queries import stages
from dockclock.sources.store import Store
from dockclock.sources.tables import Tables


def _raw_files(tables: Tables, settings: Settings) -> DataFrame:
    return backlog.with_first_cleared_at(
        backlog.get_raw_arrivals(tables["file_inventory"], settings.rules),
        backlog.get_clearing_events(
            tables["load_log"], tables["step_log"], settings.rules
        ),
    )


def unloaded_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the RAW files still pending at the end of the period."""
    files = _raw_files(Tables(spark, data_dir), settings)
    return backlog.unloaded_backlog(files, settings.period.day_after, settings.rules)


def daily_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count arrived, cleared and pending RAW files per tenant and day."""
    return backlog.daily_backlog(
        _raw_files(Tables(spark, data_dir), settings), settings.history
    )


def load_retries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return files that had a failed load, with their recovery times."""
    return loading.load_retries(Tables(spark, data_dir)["load_log"], settings.rules)


def wait_and_run_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each load attempt's latency into wait time and run time."""
    tables = Tables(spark, data_dir)
    return loading.wait_and_run_times(
        tables["load_log"], tables["file_inventory"], settings.rules
    )


def peak_load_concurrency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute peak load concurrency and busy time per tenant and day."""
    return loading.peak_load_concurrency(Tables(spark, data_dir)["load_log"])


def month_end_loads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find files that arrive and load in different months or are excluded by the cutoff."""
    tables = Tables(spark, data_dir)
    return loading.month_end_loads(
        tables["load_log"], tables["file_inventory"], settings.rules
    )


def zone_dwell(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute file dwell times from FTP to RAW and from RAW to SPLIT."""
    return movement.zone_dwell(Tables(spark, data_dir)["file_inventory"])


def step_handoffs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the delay between each processing function and the next one to read its output."""
    return movement.step_handoffs(Tables(spark, data_dir)["step_log"], settings.rules)


def lineage_cycles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find lineage cycles in the step log that cause a tenant's run to fail."""
    return ancestry.find_lineage_cycles(stages.prepare_steps(spark, data_dir, settings))


def file_families(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group files into connected components linked by copy, unpack or merge steps."""
    return ancestry.find_lineage_components(
        Tables(spark, data_dir)["step_log"], settings.rules
    )


def downstream_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the downstream reprocessing required if a source file is invalid."""
    steps = stages.prepare_steps(spark, data_dir, settings)
    loads = stages.dedupe_loads(spark, data_dir, settings)
    return ancestry.downstream_impact(steps, loads, settings.rules)


def end_to_end_turnaround(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each load's turnaround from the earliest landing of any of its ancestors."""
    return ancestry.end_to_end_turnaround(
        stages.dedupe_loads(spark, data_dir, settings),
        stages.prepare_steps(spark, data_dir, settings),
        stages.prepare_inventory(spark, data_dir, settings),
        settings.rules,
    )


def approx_load_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the median and tail percentiles of load run times, per tenant and overall."""
    return volumes.approx_load_percentiles(Tables(spark, data_dir)["load_log"])


def approx_distinct_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write daily sketches and estimate daily and trailing 30-day distinct loaded file counts."""
    sketches = volumes.daily_file_sketches(
        Tables(spark, data_dir)["load_log"], settings.rules
    )
    stored_sketches = Store.at(spark, settings.output).write(
        "daily_file_sketches", sketches
    )
    return volumes.trailing_distinct_files(stored_sketches)


def heavy_folders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find folders that hold at least 1% of their tenant's inventory."""
    return volumes.heavy_folders(
        Tables(spark, data_dir)["file_inventory"], settings.rules
    )
