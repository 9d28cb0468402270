"""File counts and mean and median turnaround per tenant and frequency.

Facts are pre-aggregated into counts per whole hour of turnaround. Downstream aggregations use this
histogram, whose size depends on the time range rather than on a tenant's file count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockclock.functions.figures import (
    integer_divide,
    frequency_key,
    frequency_label,
    frequency_order,
    hours_to_days,
)
from dockclock.operators.quantiles import (
    with_cumulative_counts,
    sum_counts_by,
    twice_median,
)

HOURS_COLUMN = "turnaround_hours"


def filter_measurable(facts: DataFrame) -> DataFrame:
    """Keep only reportable facts: those with a non-null, nonzero turnaround."""
    return facts.filter(F.col(HOURS_COLUMN) != 0)


def hour_counts(fact_counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the count ``n`` of measurable facts per tenant, frequency and turnaround."""
    return sum_counts_by(
        filter_measurable(fact_counts), "tenant", "frequency", *extra_keys, HOURS_COLUMN
    )


def mean_hours() -> Column:
    """Compute mean turnaround from a group's hour counts, truncated toward zero to whole hours."""
    return integer_divide(F.sum(F.col(HOURS_COLUMN) * F.col("n")), F.sum("n"))


def median_hours() -> Column:
    """Compute exact median turnaround from cumulative hour counts, truncated toward zero."""
    return integer_divide(twice_median(HOURS_COLUMN), 2)


def turnaround_statistics(
    counts: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_files``, ``mean_days``, ``median_days`` and ``extra_aggs`` for each group."""
    return (
        with_cumulative_counts(counts, keys, HOURS_COLUMN)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_files"),
            hours_to_days(mean_hours()).alias("mean_days"),
            hours_to_days(median_hours()).alias("median_days"),
            *extra_aggs,
        )
    )


def summarize_by_frequency(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by tenant and case-insensitive frequency, using the label that sorts first."""
    keyed_df = counts.withColumn("frequency_key", F.lower("frequency"))
    label = F.min("frequency").alias("frequency")
    return turnaround_statistics(
        keyed_df, ["tenant", "frequency_key"], label, *extra_aggs
    )


def order_by_frequency(summary: DataFrame) -> DataFrame:
    """Add ``sort_order`` and sort each tenant's rows with the most frequent deliveries first."""
    ranked_df = summary.withColumn("sort_order", frequency_order("frequency"))
    return ranked_df.orderBy("tenant", "sort_order", "frequency")


def fill_unknown_frequency(df: DataFrame) -> DataFrame:
    """Replace null and blank frequencies with ``Adhoc``."""
    return df.withColumn("frequency", frequency_label("frequency"))


def frequency_summary(counts: DataFrame, merge_unknown: bool = True) -> DataFrame:
    """Summarize turnaround per tenant and frequency, treating unknown frequencies as ``Adhoc``.

    If ``merge_unknown`` is false, null, blank and explicit ad-hoc frequencies get separate rows.
    The rollup and pivots require them to be merged.
    """
    summary = (
        summarize_by_frequency(fill_unknown_frequency(counts))
        if merge_unknown
        else fill_unknown_frequency(summarize_by_frequency(counts))
    )
    return summary.select("tenant", "frequency", "n_files", "mean_days", "median_days")


def raw_summary(counts: DataFrame) -> DataFrame:
    """Return mean and median turnaround by raw frequency, preserving null and blank values."""
    return summarize_by_frequency(counts).select(
        "tenant", "frequency", "mean_days", "median_days"
    )


def monthly_trend(monthly_counts: DataFrame) -> DataFrame:
    """Compute monthly metrics and month-over-month changes from fact counts."""
    keys = ["tenant", "frequency", "period_start"]
    normalized_df = monthly_counts.withColumn("frequency", frequency_key("frequency"))
    counts = hour_counts(normalized_df, "period_start")
    window = Window.partitionBy("tenant", "frequency").orderBy("period_start")
    is_consecutive = F.add_months(F.lag("period_start").over(window), 1) == F.col(
        "period_start"
    )

    def compute_change(metric: str) -> Column:
        return F.when(is_consecutive, F.col(metric) - F.lag(metric).over(window))

    return turnaround_statistics(counts, keys).withColumns(
        {
            "files_change": compute_change("n_files"),
            "median_change": compute_change("median_days").cast("decimal(18,4)"),
        }
    )
