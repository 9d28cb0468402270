"""Models trained on the logs through the end of the period and evaluated on later data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockclock.config import DEFAULT_SETTINGS, Period, Settings
from dockclock.models import (
    arrival_forecast,
    arrival_profiles,
    catalog_patterns,
    late_loads,
    load_seconds,
    schedules,
)
from dockclock.plans.fact_build import FactBuild
from dockclock.queries import stages
from dockclock.sources.store import Store
from dockclock.sources.tables import Tables


def _store(spark: SparkSession, settings: Settings, model: str) -> Store:
    return Store.at(spark, settings.output).section(f"models/{model}")


def predict_late_loads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each newly landed file's risk of missing a one-day target."""
    tables = Tables(spark, data_dir)
    store = _store(spark, settings, "late_loads")
    files = late_loads.get_loaded_files(
        tables["file_inventory"], tables["load_log"], settings.rules
    )
    return late_loads.predict_late_loads(files, settings.period.day_after, store)


def predict_load_seconds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each recent load's run time from its size, map and tenant."""
    runs = load_seconds.get_completed_runs(Tables(spark, data_dir)["load_log"])
    store = _store(spark, settings, "load_seconds")
    return load_seconds.predict_load_seconds(runs, settings.period.day_after, store)


def infer_schedule(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Infer each dataset's schedule from job cadence and return it with the catalog schedule."""
    tables = Tables(spark, data_dir)
    store = _store(spark, settings, "schedules")
    return schedules.infer_schedule(tables["job_log"], tables["datasets"], store)


def cluster_arrival_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group landing folders into four clusters by their hourly arrival profiles."""
    inventory = Tables(spark, data_dir)["file_inventory"]
    profiles = arrival_profiles.arrival_profiles(inventory, settings.rules)
    return arrival_profiles.cluster_profiles(
        profiles, _store(spark, settings, "arrival_profiles")
    )


def forecast_daily_arrivals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each tenant's daily RAW arrivals for the 14 days after the period."""
    return arrival_forecast.forecast_daily_arrivals(
        Tables(spark, data_dir)["file_inventory"],
        Period(settings.history.first_day, settings.period.last_day),
        _store(spark, settings, "arrival_forecast"),
        settings.rules,
    )


def suggest_catalog_patterns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest catalog changes that would assign a frequency to loads that lack one."""
    build = FactBuild.for_active_tenants(
        Tables(spark, data_dir), settings.period, settings.rules
    )
    catalog = stages.dataset_catalog(spark, data_dir, settings)
    counts = build.fact_counts("map_name", by_dataset=True)
    return catalog_patterns.suggest_catalog_patterns(counts, catalog)
