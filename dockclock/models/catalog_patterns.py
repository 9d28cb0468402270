"""Suggest catalog changes for loads with a missing frequency.

A new pattern only helps a load that matches no entry yet and has no blank schedule from its step or
job, because a blank schedule takes precedence over any pattern. For all other loads, the schedule
of the responsible dataset must be filled in.

File names within a feed differ by date and serial number. Standalone and date-length numbers are
treated as variable; a short number attached to a word is part of the feed name. All other text and
each number's length are preserved, so no file name matches two learned patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.functions.figures import UNKNOWN_FREQUENCY
from dockclock.functions.paths import extension, file_stem, logged_map_key, map_key
from dockclock.functions.text import ColumnOrName, is_blank
from dockclock.functions.wildcards import escape_wildcards
from dockclock.operators.catalog import build_catalog_index, match_catalog
from dockclock.sources.scratch import stage

FILL_SCHEDULE = "fill_schedule"
ADD_PATTERN = "add_pattern"
ADD_MAP = "add_map"
FIX_LOGGED_MAP = "fix_logged_map"
REVIEW_OVERLAP = "review_overlap"

# Matches the first digit of a variable number, or a digit directly after the previous match.
VARYING_DIGIT_REGEX = r"(?:(?<![\p{L}0-9])|(?=[0-9]{6})|\G)[0-9]"

# Loads spanning at least this many days get the first schedule whose limit covers their mean gap.
MIN_SPAN_DAYS = 7
MAX_MEAN_GAP_DAYS = {"Daily": 3.5, "Weekly": 10, "BiWeekly": 20, "Monthly": 45}


def learn_pattern(stem: ColumnOrName) -> Column:
    """Build a pattern from a file stem, replacing each variable digit with ``[0-9]``."""
    return F.regexp_replace(escape_wildcards(stem), VARYING_DIGIT_REGEX, "[0-9]")


def suggest_catalog_patterns(fact_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one proposal per dataset to update or entry to add, with counts of affected facts.

    ``fact_counts`` must be grouped by map name and dataset. ``action`` is one of:

    - ``fill_schedule``: replace the blank or null schedule of ``dataset_id`` with ``schedule``;
    - ``add_pattern``: add the entry; its map is active in the catalog;
    - ``add_map``: add the entry, and register or reactivate its map;
    - ``review_overlap``: the entry would double-count ``n_overlapping`` files that another entry
      also matches;
    - ``fix_logged_map``: the logged map name is missing or cannot be looked up.

    The first three give the affected loads a frequency without duplicating any facts. The proposed
    ``schedule`` is the mode among the ``n_known_files`` that match the proposal and have a
    frequency; if there are none, it is inferred from the load cadence.
    """
    load_columns = (
        "tenant",
        "path",
        "map_name",
        "load_end",
        "frequency",
        "pattern_dataset",
        "n",
    )
    proposal = F.when(is_blank("frequency"), _suggest_fix()).alias("proposal")
    loads = stage(fact_counts.select(*load_columns, proposal))
    load_day = F.to_date("load_end")
    proposals = stage(
        loads.filter(F.isnotnull("proposal"))
        .groupBy("proposal")
        .agg(
            F.count_distinct("path").alias("n_files"),
            F.sum("n").alias("n_facts"),
            F.count_distinct(load_day).alias("n_load_days"),
            F.datediff(F.max(load_day), F.min(load_day)).alias("span_days"),
            F.min("path").alias("example_path"),
        )
    )
    known_maps = catalog.select(
        "tenant", map_key("map_name").alias("map_name")
    ).distinct()
    action = (
        F.when(F.col("action") != ADD_PATTERN, F.col("action"))
        .when(F.col("n_overlapping") > 0, REVIEW_OVERLAP)
        .when(F.col("active"), ADD_PATTERN)
        .otherwise(ADD_MAP)
    )
    return (
        proposals.join(_evaluate_proposals(proposals, loads), "proposal", "left")
        .select("*", "proposal.*")
        .join(
            known_maps.withColumn("active", F.lit(True)), ["tenant", "map_name"], "left"
        )
        .fillna(0, ["n_known_files", "n_overlapping"])
        .select(
            "tenant",
            action.alias("action"),
            "dataset_id",
            "map_name",
            "file_ext",
            "file_pattern",
            F.coalesce("known_schedule", _infer_schedule()).alias("schedule"),
            "n_files",
            "n_facts",
            "n_load_days",
            "n_known_files",
            "n_overlapping",
            "example_path",
        )
    )


def _suggest_fix() -> Column:
    """Propose a fix for a missing frequency: update the responsible dataset, or add an entry."""
    source_dataset = F.expr(
        "CASE frequency_source WHEN 'step' THEN step_dataset WHEN 'job' THEN job_dataset "
        "ELSE pattern_dataset END"
    )
    catalog_map_key = F.nullif(map_key("map_name"), F.lit(""))
    action = (
        F.when(source_dataset.isNotNull(), FILL_SCHEDULE)
        .when(logged_map_key("map_name") == catalog_map_key, ADD_PATTERN)
        .otherwise(FIX_LOGGED_MAP)
    )
    entry = {
        "map_name": catalog_map_key,
        "file_ext": extension("path"),
        "file_pattern": learn_pattern(file_stem("path", extension("path"))),
    }
    entry_fields = (
        F.when(source_dataset.isNull(), value).alias(name)
        for name, value in entry.items()
    )
    return F.struct(
        "tenant",
        action.alias("action"),
        source_dataset.alias("dataset_id"),
        *entry_fields,
    )


def _evaluate_proposals(proposals: DataFrame, loads: DataFrame) -> DataFrame:
    """Match each proposal against all loads to find known frequencies and double-counted files."""
    candidates = proposals.selectExpr("proposal.*", "proposal AS tried")
    index = build_catalog_index(
        candidates.filter(F.col("action") == ADD_PATTERN), ["tried"]
    )
    is_overlapping = F.isnotnull("pattern_dataset") | F.expr(
        f"proposal.action = '{ADD_PATTERN}' AND proposal != entry.tried"
    )
    entry_matches = match_catalog(loads, index).select(
        "entry.tried", "path", "frequency", is_overlapping
    )
    datasets = candidates.selectExpr("tenant", "dataset_id AS pattern_dataset", "tried")
    dataset_matches = loads.join(datasets, ["tenant", "pattern_dataset"])
    return (
        entry_matches.union(
            dataset_matches.selectExpr("tried", "path", "frequency", "false")
        )
        .toDF("proposal", "path", "frequency", "doubled")
        .groupBy("proposal", "path")
        .agg(
            F.expr("min(nullif(frequency, '')) AS frequency"),
            F.expr("any(doubled) AS doubled"),
        )
        .groupBy("proposal")
        .agg(
            F.count("frequency").alias("n_known_files"),
            F.mode("frequency", deterministic=True).alias("known_schedule"),
            F.count_if("doubled").alias("n_overlapping"),
        )
    )


def _infer_schedule() -> Column:
    mean_gap = F.try_divide("span_days", F.col("n_load_days") - 1)
    candidates = [
        F.when(mean_gap <= days, name) for name, days in MAX_MEAN_GAP_DAYS.items()
    ]
    schedule = F.when(F.col("span_days") >= MIN_SPAN_DAYS, F.coalesce(*candidates))
    return F.coalesce(schedule, F.lit(UNKNOWN_FREQUENCY))
