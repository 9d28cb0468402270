"""Turnaround reports for the reporting period, computed directly from the logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dockclock.config import DEFAULT_SETTINGS, Settings
from dockclock.plans.fact_build import FactBuild
from dockclock.plans.fact_store import stack_periods
from dockclock.plans.history import History
from dockclock.reports import pivots, review, rollup, summaries, targets
from dockclock.session import run_concurrently
from dockclock.sources.scratch import stage
from dockclock.sources.store import Store
from dockclock.sources.tables import Tables


def _build(tables: Tables, settings: Settings) -> FactBuild:
    return FactBuild.for_active_tenants(tables, settings.period, settings.rules)


def _hour_counts(tables: Tables, settings: Settings) -> DataFrame:
    return summaries.hour_counts(_build(tables, settings).timed_counts())


def _pivot(
    tables: Tables, settings: Settings, name: str, metrics: Mapping[str, str]
) -> DataFrame:
    summary = stage(summaries.frequency_summary(_hour_counts(tables, settings)))
    pivoted_df = pivots.pivot(summary, pivots.frequency_names(summary), metrics)
    stored_df = Store.at(tables.spark, settings.output).write(name, pivoted_df)
    return pivots.standard_columns(stored_df, metrics).orderBy("tenant")


def frequency_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the file count and mean and median turnaround per tenant and frequency."""
    counts = _hour_counts(Tables(spark, data_dir), settings)
    return summaries.order_by_frequency(summaries.frequency_summary(counts))


def raw_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return mean and median turnaround by raw frequency, including null and blank values."""
    counts = _hour_counts(Tables(spark, data_dir), settings)
    return summaries.order_by_frequency(summaries.raw_summary(counts))


def ola_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return turnaround and OLA compliance and miss rates per tenant and frequency."""
    tables = Tables(spark, data_dir)
    return targets.ola_summary(
        _hour_counts(tables, settings), tables["ola"], settings.rules
    )


def tenant_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the weighted mean and median across tenants per frequency, with the OLA target."""
    tables = Tables(spark, data_dir)
    summary = summaries.frequency_summary(_hour_counts(tables, settings))
    return rollup.tenant_rollup(summary, tables["ola"], settings.period)


def pivot_both(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write tenant means and medians pivoted by frequency; return only standard frequencies."""
    return _pivot(Tables(spark, data_dir), settings, "pivot_both", pivots.BOTH)


def pivot_mean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write tenant means pivoted by frequency; return only standard frequencies."""
    return _pivot(Tables(spark, data_dir), settings, "pivot_mean", pivots.MEAN)


def pivot_median(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write tenant medians pivoted by frequency; return only standard frequencies."""
    return _pivot(Tables(spark, data_dir), settings, "pivot_median", pivots.MEDIAN)


def rank_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank measurable facts, adding each group's size, median ranks and on-time count."""
    tables = Tables(spark, data_dir)
    return targets.rank_facts(
        _build(tables, settings).facts(), tables["ola"], settings.rules
    )


def ola_misses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return facts that missed their OLA target and write them as CSV partitioned by tenant."""
    tables = Tables(spark, data_dir)
    facts = _build(tables, settings).facts()
    misses = stage(targets.ola_misses(facts, tables["ola"], settings.rules))
    Store.at(spark, settings.output).write_csv("ola_misses", misses, by_tenant=True)
    return misses


def misses_by_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down each tenant's OLA misses by map to show where faster loads would help."""
    tables = Tables(spark, data_dir)
    counts = _build(tables, settings).timed_counts("map_name")
    return targets.misses_by_map(counts, tables["ola"], settings.rules)


def compliance_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return pooled turnaround and compliance by tenant, by frequency, by both and overall."""
    tables = Tables(spark, data_dir)
    return targets.compliance_totals(
        _hour_counts(tables, settings), tables["ola"], settings.rules
    )


def target_what_if(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the share of files that would meet each target from 0 to 14 days."""
    return targets.target_what_if(_hour_counts(Tables(spark, data_dir), settings))


def monthly_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the month-over-month turnaround trend per tenant and frequency."""
    tables = Tables(spark, data_dir)
    months = settings.history.months()
    history = History(tables, months, settings.rules)
    builds = [history.build(month) for month in months]
    counts = run_concurrently(spark, *(build.timed_counts for build in builds))
    return summaries.monthly_trend(
        stack_periods(dict(zip(months, counts, strict=True)))
    )


def slowest_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ten files with the longest turnaround per tenant and frequency."""
    return review.slowest_files(
        _build(Tables(spark, data_dir), settings).timed_counts()
    )


def weekend_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare turnaround under three weekend policies, by tenant and landing day of week."""
    return review.weekend_impact(
        _build(Tables(spark, data_dir), settings).timed_counts()
    )


def audit_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deterministically sample 20 paths per tenant and landing source for manual review."""
    build = FactBuild(Tables(spark, data_dir), settings.period, settings.rules)
    return review.audit_sample(build.landing_counts())
