"""Skew-tolerant running aggregates over ordered groups of any size.

A window function sends a whole group to one task. Here only non-skewed groups are handled that way.
Groups with hot keys are range-partitioned into slices, and each slice is aggregated independently
and combined with the totals of the preceding slices. Ranks, lagged values, as-of joins and exact
quantiles are all built on this.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockclock.functions.text import ColumnOrName
from dockclock.operators.skew import HotKeys
from dockclock.sources.scratch import stage


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a column, with a function that combines two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    of_no_rows: int | None = None
    whole_group: bool = False


def sum_before(value: ColumnOrName) -> WindowAggregate:
    """Sum over the group's preceding rows; 0 on its first row."""
    return WindowAggregate(value, F.sum, operator.add, of_no_rows=0)


def max_before(value: ColumnOrName) -> WindowAggregate:
    """Take the maximum over the group's preceding rows; null if none has a value."""
    return WindowAggregate(value, F.max, F.greatest)


def min_before(value: ColumnOrName) -> WindowAggregate:
    """Take the minimum over the group's preceding rows; null if none has a value."""
    return WindowAggregate(value, F.min, F.least)


def group_sum(value: ColumnOrName) -> WindowAggregate:
    """Sum over all rows of the group."""
    return replace(sum_before(value), whole_group=True)


def with_running_aggregates(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    hot_keys: HotKeys,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add a column for each aggregate. Rows that tie on ``order`` are ordered arbitrarily."""
    if not hot_keys:
        return _apply_window_aggregates(df, keys, order, aggregates)
    non_skewed, skewed = hot_keys.split(df, F.xxhash64(*keys))
    sliced = with_sliced_running_aggregates(skewed, keys, order, **aggregates)
    return _apply_window_aggregates(non_skewed, keys, order, aggregates).unionByName(
        sliced
    )


def _apply_window_aggregates(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggregates: dict[str, WindowAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)

    def apply_over_window(agg: WindowAggregate) -> Column:
        frame_end = Window.unboundedFollowing if agg.whole_group else -1
        window_frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.coalesce(
            agg.aggregate(agg.value).over(window_frame), F.lit(agg.of_no_rows)
        )

    return df.withColumns(
        {name: apply_over_window(agg) for name, agg in aggregates.items()}
    )


def with_sliced_running_aggregates(
    df: DataFrame, keys: list[str], order: list[str], **aggregates: WindowAggregate
) -> DataFrame:
    """Add aggregates like ``with_running_aggregates``, treating every group as potentially skewed."""
    # The row ID lets a slice boundary fall within a run of tied rows. Both the row ID and the
    # slice ID are materialized because they are nondeterministic and would change on recomputation.
    with_row_ids = stage(df.withColumn("_serial", F.monotonically_increasing_id()))
    sliced = stage(
        with_row_ids.repartitionByRange(*keys, *order, "_serial")
        .withColumn("_slice", F.spark_partition_id())
        .drop("_serial")
    ).withColumn("_group", F.struct(*keys))

    slice_key = ["_group", "_slice"]
    partial_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
    slice_totals = sliced.groupBy(*slice_key).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in partial_aggs.items())
    )
    offset_aggs = {name: replace(agg, value=name) for name, agg in partial_aggs.items()}
    offsets = _apply_window_aggregates(
        slice_totals, ["_group"], ["_slice"], offset_aggs
    )

    def apply_offset(name: str, agg: WindowAggregate) -> Column:
        offset = F.col(f"_carried_{name}")
        return offset if agg.whole_group else agg.combine(offset, F.col(name))

    return (
        _apply_window_aggregates(sliced, slice_key, order, aggregates)
        .join(offsets, slice_key)
        .withColumns(
            {name: apply_offset(name, agg) for name, agg in aggregates.items()}
        )
        .drop(*slice_key, *partial_aggs)
    )
