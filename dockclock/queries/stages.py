"""Individual fact build stages, exposed as queries for debugging metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockclock.config import DEFAULT_SETTINGS, Settings
from dockclock.operators import catalog, lineage, staging
from dockclock.plans.fact_build import CATALOG_TABLES, FactBuild
from dockclock.sources.store import Store
from dockclock.sources.tables import Tables


def _build(spark: SparkSession, data_dir: str, settings: Settings) -> FactBuild:
    return FactBuild(Tables(spark, data_dir), settings.period, settings.rules)


def _write_failed_tenants(build: FactBuild, settings: Settings) -> None:
    Store.at(build.tables.spark, settings.output).write(
        "failed_tenants", build.lineage.failures
    )


def dataset_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join datasets with their file types and active load maps."""
    tables = Tables(spark, data_dir)
    return catalog.build_dataset_catalog(*(tables[name] for name in CATALOG_TABLES))


def dataset_schedules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the schedules loads inherit from their dataset; each adds one fact per load."""
    return catalog.get_dataset_schedules(dataset_catalog(spark, data_dir, settings))


def prepare_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the period's inventory scans with canonical paths and landing times."""
    scans = Tables(spark, data_dir)["file_inventory"]
    return staging.prepare_inventory(scans, settings.period, settings.rules)


def zone_twins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find files with the same name and size in both the RAW and SPLIT zones."""
    return staging.zone_twins(prepare_inventory(spark, data_dir, settings))


def dedupe_loads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate the period's load attempts to one load per file."""
    attempts = Tables(spark, data_dir)["load_log"]
    return staging.dedupe_loads(attempts, settings.period, settings.rules)


def prepare_steps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return processing steps as lineage edges between canonical paths."""
    return _build(spark, data_dir, settings).steps


def prepare_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return load jobs as (dataset, canonical path) pairs."""
    return _build(spark, data_dir, settings).jobs


def deepest_chain(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each step with its longest lineage chain's root and depth; write failed tenants."""
    build = _build(spark, data_dir, settings)
    _write_failed_tenants(build, settings)
    return build.lineage.steps


def failed_tenants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return tenants a run would skip for lineage cycles or excessive depth, with their errors."""
    return _build(spark, data_dir, settings).lineage.failures


def trace_lineage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every lineage chain from each ancestor to each file; write failed tenants."""
    build = _build(spark, data_dir, settings)
    _write_failed_tenants(build, settings)
    return lineage.enumerate_chains(build.steps, build.lineage)


def repair_outputs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return traced steps with missing outputs inferred from the loads."""
    return _build(spark, data_dir, settings).repaired_steps


def load_landings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each load with its file's landing time and the source of that timestamp."""
    return _build(spark, data_dir, settings).landings()


def schedule_via_pattern(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each load to catalog entries by map and file name pattern."""
    loads = dedupe_loads(spark, data_dir, settings)
    matched_loads = catalog.match_catalog(
        loads, _build(spark, data_dir, settings).patterns
    )
    return matched_loads.select(*staging.LOAD_KEY, "entry.*")
