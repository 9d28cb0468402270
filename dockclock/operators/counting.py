"""Aggregate fact counts without materializing individual fact rows.

A load produces one fact per combination of its matching steps, scans, jobs and patterns, so a path
that is scanned and loaded repeatedly fans out to the product of those counts. Summaries need only
clock hours and schedules, so each side is pre-aggregated by hour or schedule and the joins multiply
the counts ``n`` instead of the rows. The row count per path then depends on the calendar, not on
how often the path appears in the logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.functions.clock import truncate_to_hour
from dockclock.functions.paths import original_file_hash, strip_correction_markers
from dockclock.functions.text import ColumnOrName, coalesce_with_source
from dockclock.keys import FILE_KEY, INPUT_KEY, OUTPUT_KEY
from dockclock.operators.landings import LANDING_SOURCES
from dockclock.operators.quantiles import sum_counts_by, count_by
from dockclock.operators.skew import GROUP_COLUMN, JoinSpec, equi_join, join_in_groups
from dockclock.operators.staging import RAW, SPLIT


def with_unit_count(df: DataFrame) -> DataFrame:
    """Add a count column ``n`` set to 1 on every row."""
    return df.withColumn("n", F.lit(1).cast("long"))


def to_fact_counts(facts: DataFrame) -> DataFrame:
    """Convert row-level facts, such as stored ones, to the schema used by summaries and checks."""
    scanned_at = F.coalesce("input_created_at", "raw_created_at", "split_created_at")
    flags = {"has_input": F.isnotnull("in_path"), "was_scanned": scanned_at.isNotNull()}
    return with_unit_count(facts).withColumns(flags)


def join_counts(counts: DataFrame, spec: JoinSpec) -> DataFrame:
    """Join pre-aggregated tables with ``join_in_groups``; ``n`` becomes the joined row count."""
    return _multiply_counts(
        join_in_groups(counts, spec._replace(rows=_as_match_counts(spec.rows)))
    )


def count_scans(inventory: DataFrame) -> DataFrame:
    """Count scans by path, zone and landing hour."""
    scans_with_path = inventory.filter(F.isnotnull("path"))
    return count_by(
        scans_with_path,
        *FILE_KEY,
        "zone_name",
        truncate_to_hour("landed_at").alias("landed_at"),
    )


def count_loads(loads: DataFrame, group_cols: Sequence[ColumnOrName]) -> DataFrame:
    """Sum load counts by path, zone twin landing hour and ``group_cols``."""
    twin_hour = truncate_to_hour("twin_landed_at").alias("twin_landed_at")
    return sum_counts_by(loads, GROUP_COLUMN, *FILE_KEY, twin_hour, *group_cols)


def count_producers(
    steps: DataFrame, scans: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join steps to their input's scan counts and aggregate by output and ``group_cols``."""
    input_scans = scans.selectExpr(
        "tenant", "path AS in_path", "landed_at AS input_landed_at", "n"
    )
    has_input = F.isnotnull("in_path").alias("has_input")
    joined = _multiply_counts(
        equi_join(
            with_unit_count(steps), _as_match_counts(input_scans), INPUT_KEY, "left"
        )
    )
    return sum_counts_by(joined, *OUTPUT_KEY, has_input, "input_landed_at", *group_cols)


def count_landings(
    loads: DataFrame,
    producers: DataFrame,
    scans: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Resolve landings like ``landings.load_landings``, but from pre-aggregated inputs.

    Adds ``landing_source``, ``has_input`` (the step has an input) and ``was_scanned`` (the file or
    that input was scanned). Landing times stay in the ``witness`` histogram column until
    ``split_by_landing_hour`` explodes it.
    """
    keyed_loads = loads.withColumn("out_path", strip_correction_markers("path", rules))
    with_producers = join_counts(
        keyed_loads, JoinSpec(producers, OUTPUT_KEY, F.xxhash64(*OUTPUT_KEY))
    )
    zone_histograms = (
        scans.filter(F.col("zone_name").isin(RAW, SPLIT))
        .groupBy(*FILE_KEY)
        .agg(
            _zone_landing_histogram(RAW).alias("raw"),
            _zone_landing_histogram(SPLIT).alias("split"),
        )
    )
    with_histograms = join_in_groups(
        with_producers, JoinSpec(zone_histograms, FILE_KEY, original_file_hash(rules))
    ).withColumns(
        {
            source: _single_landing_histogram(f"{source}_landed_at")
            for source in ("input", "twin")
        }
    )
    histogram, source = coalesce_with_source(
        {source: source for source in LANDING_SOURCES}
    )
    return with_histograms.withColumns(
        {
            "witness": histogram,
            "landing_source": source,
            "has_input": F.expr("has_input IS TRUE"),
            "was_scanned": F.expr("coalesce(input, raw, split) IS NOT NULL"),
            "n": F.expr("n * coalesce(raw.total, 1) * coalesce(split.total, 1)"),
        }
    ).drop("out_path", "input_landed_at", "twin_landed_at", *LANDING_SOURCES)


def split_by_landing_hour(landings: DataFrame) -> DataFrame:
    """Explode the ``witness`` histogram, distributing each count across its ``landed_at`` hours."""
    return (
        landings.selectExpr("*", "inline_outer(witness.hours) AS (landed_at, n_then)")
        .withColumn("n", F.expr("coalesce(n div witness.total * n_then, n)"))
        .drop("witness", "n_then")
    )


def _as_match_counts(counts: DataFrame) -> DataFrame:
    return counts.withColumnRenamed("n", "n_matches")


def _multiply_counts(joined: DataFrame) -> DataFrame:
    return joined.withColumn("n", F.expr("n * coalesce(n_matches, 1)")).drop(
        "n_matches"
    )


def _zone_landing_histogram(zone: str) -> Column:
    """Aggregate a path's scans in one zone; ``hours`` has at most one entry per hour of the period."""
    zone_filter = f"FILTER (WHERE zone_name = '{zone}')"
    hours = f"collect_list(struct(landed_at, n)) {zone_filter}"
    total = f"sum(n) {zone_filter}"
    return F.expr(f"if({total} > 0, struct({hours} AS hours, {total} AS total), NULL)")


def _single_landing_histogram(time_col: str) -> Column:
    hours = f"array(struct({time_col} AS landed_at, 1L AS n))"
    return F.expr(
        f"if({time_col} IS NOT NULL, struct({hours} AS hours, 1L AS total), NULL)"
    )
