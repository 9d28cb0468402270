"""Exact medians and percentiles from value counts, so no task has to hold all of a group's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.operators.ordered import group_sum, with_running_aggregates, sum_before
from dockclock.operators.skew import NO_HOT_KEYS, HotKeys


def count_by(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Group by ``columns`` and return each group's row count as ``n``."""
    return df.groupBy(*columns).agg(F.count("*").alias("n"))


def sum_counts_by(counts: DataFrame, *columns: str | Column) -> DataFrame:
    """Group by ``columns`` and sum ``n``; the equivalent of ``count_by`` for pre-aggregated rows."""
    return counts.groupBy(*columns).agg(F.sum("n").alias("n"))


def with_cumulative_counts(
    counts: DataFrame, keys: list[str], value_col: str, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Add the cumulative counts needed to aggregate ``quantile`` and ``twice_median`` by ``keys``.

    ``hot_keys`` is needed only when ``value_col`` can have very high cardinality within a group.
    """
    return with_running_aggregates(
        counts,
        keys,
        [value_col],
        hot_keys,
        n_below=sum_before("n"),
        n_total=group_sum("n"),
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of the rows at or below it."""
    return F.min(
        F.when(
            F.expr(f"(n_below + n) * 100 >= n_total * {percent:d}"), F.col(value_col)
        )
    )


def twice_median(value_col: str) -> Column:
    """Return the sum of the two middle values, or twice the middle value for an odd-sized group."""
    upper_median = F.min(
        F.when(F.expr("(n_below + n) * 2 > n_total"), F.col(value_col))
    )
    return quantile(value_col, 50).cast("decimal(28,6)") + upper_median
