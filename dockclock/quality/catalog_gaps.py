"""Audits that list dataset catalog gaps for maintainers to fix."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.functions.paths import short_map_name
from dockclock.functions.text import normalize_text, is_blank
from dockclock.keys import DATASET_KEY


def catalog_audit(
    datasets: DataFrame,
    dataset_details: DataFrame,
    maps: DataFrame,
    step_log: DataFrame,
    job_log: DataFrame,
) -> DataFrame:
    """Find datasets with missing, incomplete or conflicting entries and count their log rows."""
    mapped = dataset_details.join(
        maps.filter("active"), ["tenant", "detail_id"], "left_semi"
    )
    schedule = F.nullif(normalize_text("schedule"), F.lit("")).alias("schedule")
    flagged_sources = [
        datasets.select(*DATASET_KEY, F.lit(True).alias("listed"), schedule),
        dataset_details.select(*DATASET_KEY, F.lit(True).alias("detailed")),
        mapped.select(*DATASET_KEY, F.lit(True).alias("mapped")),
        step_log.select(*DATASET_KEY, F.lit(True).alias("logged")),
        job_log.select(*DATASET_KEY, F.lit(True).alias("logged")),
    ]
    problem = (
        F.when(F.count("listed") == 0, "not_in_catalog")
        .when(F.count("detailed") == 0, "no_detail")
        .when(F.count("mapped") == 0, "no_active_map")
        .when(F.count_distinct("schedule") == 0, "no_schedule")
        .when(F.count_distinct("schedule") > 1, "conflicting_schedules")
    )
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), flagged_sources
        )
        .filter(F.isnotnull("dataset_id"))
        .groupBy(*DATASET_KEY)
        .agg(problem.alias("problem"), F.count("logged").alias("n_log_rows"))
        .filter(F.isnotnull("problem"))
    )


def unknown_frequency_maps(fact_counts: DataFrame, maps: DataFrame) -> DataFrame:
    """Summarize facts with no frequency by tenant and map, including each map's catalog state."""
    map_states = maps.groupBy(
        "tenant", short_map_name("map_name").alias("short_name")
    ).agg(
        F.when(F.bool_or("active"), "active").otherwise("inactive").alias("map_state")
    )
    return (
        fact_counts.filter(is_blank("frequency"))
        .groupBy("tenant", "map_name")
        .agg(
            F.sum("n").alias("n_facts"),
            F.count_distinct("path").alias("n_files"),
            F.min("path").alias("example_path"),
        )
        .withColumn("short_name", short_map_name("map_name"))
        .join(map_states, ["tenant", "short_name"], "left")
        .fillna("unknown", "map_state")
        .select("tenant", "map_name", "map_state", "n_facts", "n_files", "example_path")
    )
