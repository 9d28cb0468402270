"""Jobs that build and write facts and reports."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockclock.config import DEFAULT_SETTINGS, Period, Settings
from dockclock.operators.tenants import get_active_tenants
from dockclock.plans import fact_store, monthly_run
from dockclock.plans.fact_store import RESUME, Pace
from dockclock.plans.history import History
from dockclock.plans.stored_reports import unpivot_report_metrics, stored_reports
from dockclock.session import run_concurrently
from dockclock.sources.scratch import scratch_scope
from dockclock.sources.store import Store
from dockclock.sources.tables import Tables


def build_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and write the period's facts: turnaround and frequency for each loaded file."""
    store = Store.at(spark, settings.output)
    stored = fact_store.store_facts(
        Tables(spark, data_dir), store, settings.period, settings.rules
    )
    return stored.facts()


def build_facts_weekend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and write the facts, measuring turnaround from Monday for weekend landings."""
    rules = replace(settings.rules, weekend_to_monday=True)
    return build_facts(spark, data_dir, replace(settings, rules=rules))


def backfill_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill facts for months in the history range that have not been fully built."""
    store = Store.at(spark, settings.output)
    months = fact_store.backfill(
        Tables(spark, data_dir), store, settings.history, settings.rules
    )
    return fact_store.stack_periods(
        {month.period: month.facts() for month in months}
    ).select(
        "period_start",
        "tenant",
        "path",
        "map_name",
        "frequency",
        "turnaround_hours",
        "load_end",
    )


def report_stored_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all metrics from four reports per historical month, building only missing facts."""
    tables = Tables(spark, data_dir)
    store = Store.at(spark, settings.output)
    report_names = "frequency_summary", "ola_summary", "raw_summary", "coverage_counts"

    def get_metrics(month: Period) -> DataFrame:
        return unpivot_report_metrics(
            stored_reports(store, month, report_names, tables["ola"], settings.rules)
        )

    months = settings.history.months()
    unpublished = [
        month for month in months if not fact_store.FactStore(store, month).is_published
    ]
    with scratch_scope():
        history = History(tables, unpublished, settings.rules)
        builds = (
            partial(
                fact_store.store_facts,
                tables,
                store,
                month,
                settings.rules,
                RESUME,
                history,
            )
            for month in unpublished
        )
        run_concurrently(spark, *builds)
    metric_dfs = run_concurrently(
        spark, *(partial(get_metrics, month) for month in months)
    )
    return fact_store.stack_periods(dict(zip(months, metric_dfs, strict=True)))


def monthly_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the full monthly job and return all metrics from the six stored report tables."""
    tables = Tables(spark, data_dir)
    store = Store.at(spark, settings.output)
    run = monthly_run.run_monthly_report(tables, store, settings.as_of, settings.rules)
    return monthly_run.report_cells(run.reports)


def resume_monthly_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the monthly job for half the tenants, resume it for the rest, and return its status."""
    tables = Tables(spark, data_dir)
    store = Store.at(spark, settings.output)
    batch_size = max(get_active_tenants(tables["tenants"]).count() // 2, 1)
    for pace in (Pace(tenants_per_wave=batch_size, max_waves=1), RESUME):
        run = monthly_run.run_monthly_report(
            tables, store, settings.as_of, settings.rules, pace
        )
    return run.facts.status().drop("failed_stage")


def tenant_readiness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check whether each active tenant has the required procedure and write the result as CSV."""
    store = Store.at(spark, settings.output)
    return monthly_run.write_readiness(Tables(spark, data_dir), store, settings.rules)
