"""Data quality checks for the logs, catalog and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockclock.config import DEFAULT_SETTINGS, Settings
from dockclock.plans.fact_build import CATALOG_TABLES, FactBuild
from dockclock.quality import (
    catalog_gaps,
    coverage,
    deliveries,
    recovery,
    tracking_gaps,
    validation,
)
from dockclock.queries import stages
from dockclock.sources.store import Store
from dockclock.sources.tables import Tables


def _active_build(spark: SparkSession, data_dir: str, settings: Settings) -> FactBuild:
    return FactBuild.for_active_tenants(
        Tables(spark, data_dir), settings.period, settings.rules
    )


def validate_logs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each log's valid and quarantined rows, and return counts by validation result."""
    return validation.validate_logs(
        Tables(spark, data_dir), Store.at(spark, settings.output)
    )


def coverage_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each tenant's loaded files and facts missing a frequency, scan or step."""
    return coverage.coverage_counts(
        _active_build(spark, data_dir, settings).fact_counts()
    )


def fact_fanout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find files that are counted more than once in the reports."""
    build = _active_build(spark, data_dir, settings)
    return coverage.fact_fanout(
        build.timed_counts(), build.loads, build.producers, settings.rules
    )


def frequency_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which logs supply each tenant's frequencies and how often they conflict."""
    return coverage.frequency_sources(
        _active_build(spark, data_dir, settings).fact_counts()
    )


def landing_reliability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how often each landing time source yields an unknown, zero or negative turnaround."""
    return coverage.landing_reliability(
        _active_build(spark, data_dir, settings).timed_counts()
    )


def catalog_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find datasets with missing, incomplete or inconsistent catalog entries."""
    tables = Tables(spark, data_dir)
    input_dfs = (tables[name] for name in (*CATALOG_TABLES, "step_log", "job_log"))
    return catalog_gaps.catalog_audit(*input_dfs)


def unknown_frequency_maps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return maps whose loads have no frequency, with their catalog status."""
    build = _active_build(spark, data_dir, settings)
    return catalog_gaps.unknown_frequency_maps(
        build.fact_counts("map_name"), build.tables["maps"]
    )


def functions_missing_output(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the steps that log an input but no output, and return counts by function."""
    steps = tracking_gaps.steps_missing_output(
        Tables(spark, data_dir)["step_log"], settings.rules
    )
    stored_steps = Store.at(spark, settings.output).write("steps_missing_output", steps)
    return tracking_gaps.count_by_function(stored_steps)


def untracked_loads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find folders and file types whose files are loaded but never scanned."""
    tables = Tables(spark, data_dir)
    return tracking_gaps.untracked_loads(
        tables["load_log"], tables["file_inventory"], settings.rules
    )


def untraced_fixed_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find manually corrected files with no matching step in the log."""
    return tracking_gaps.untraced_fixed_files(
        stages.dedupe_loads(spark, data_dir, settings),
        stages.prepare_steps(spark, data_dir, settings),
        stages.prepare_inventory(spark, data_dir, settings),
        settings.rules,
    )


def path_spellings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each log's path formats and count files with multiple path variants."""
    return tracking_gaps.path_spellings(Tables(spark, data_dir), settings.rules)


def recover_unknown_landings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest landing times for loads with no matching scan."""
    build = FactBuild(Tables(spark, data_dir), settings.period, settings.rules)
    landings = build.landing_counts("file_size", "load_end")
    return recovery.recover_unknown_landings(
        landings.filter("landing_source IS NULL"), build.scans
    )


def redelivered_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find files that were redelivered to the same path."""
    return deliveries.redelivered_files(
        Tables(spark, data_dir)["file_inventory"], settings.rules
    )


def size_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find deliveries that are unusually small or large for their folder and file type."""
    return deliveries.size_outliers(
        Tables(spark, data_dir)["file_inventory"], settings.rules
    )


def missed_deliveries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find intervals in which a scheduled dataset went too long without a load job."""
    tables = Tables(spark, data_dir)
    return deliveries.missed_deliveries(
        tables["datasets"],
        tables["job_log"],
        settings.history.day_after,
        settings.rules,
    )
