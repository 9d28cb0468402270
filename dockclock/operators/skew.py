"""Hot key detection and skew-resistant joins.

Adaptive query execution (AQE) splits a join whose inputs are skewed. It cannot split a window or
the right side of a left join, and it does not detect join explosion, where a few thousand rows on
each side produce millions. Those cases are handled here and in ``ordered``.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockclock.session import shuffle_partitions, run_concurrently
from dockclock.sources.scratch import stage, stage_with_metrics

SKEW_THRESHOLD_SETTING = "spark.dockclock.crowdedRows"
DEFAULT_SKEW_THRESHOLD = 200_000
SAMPLES_PER_HOT_KEY = 50
PAIRS_PER_TASK = 250_000
MAX_TASKS = 100_000
GROUP_COLUMN = "_group"


@dataclass(frozen=True)
class HotKeys:
    """A table of hot key hashes. They affect only the execution strategy, never the result."""

    hashes: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.hashes is not None

    def split(self, rows: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split the rows into those with regular keys and those with hot keys."""
        hashes = self.hashes.select("_crowd")
        is_hot = key_hash == F.col("_crowd")
        return rows.join(hashes, is_hot, "left_anti"), rows.join(
            hashes, is_hot, "left_semi"
        )


NO_HOT_KEYS = HotKeys()


class JoinSpec(NamedTuple):
    """The right side of a left join. Matching rows have the same ``group`` hash."""

    rows: DataFrame
    keys: list[str]
    group: Column


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the input or output row count at which a key is split across several tasks."""
    return int(spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD)))


def find_hot_keys(
    keys: Sequence[str], *dfs: DataFrame, skip_nulls: bool = False
) -> HotKeys:
    """Estimate the hot keys from a small sample, which costs a scan but almost no shuffle."""
    min_rows = get_skew_threshold(dfs[0].sparkSession)
    min_samples = min(SAMPLES_PER_HOT_KEY, min_rows)
    samples = (df.sample(min_samples / min_rows, seed=0).select(*keys) for df in dfs)
    sample = reduce(DataFrame.union, samples)
    grouped = (sample.dropna() if skip_nulls else sample).groupBy(
        F.xxhash64(*keys).alias("_crowd")
    )
    hot_hashes, metrics = stage_with_metrics(
        grouped.count().filter(f"count >= {min_samples}"), n=F.count("*")
    )
    return HotKeys(hot_hashes) if metrics["n"] else NO_HOT_KEYS


def equi_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns, with their hash as the first join key. Keeps the left keys.

    The hash has two purposes. It speeds up sorting: Spark sorts on a prefix of the first key and
    compares whole rows only on ties, which are very common for tenants and paths. It also gives the
    join its own shuffles: AQE does not split a join that shares a shuffle with an aggregation.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the two sides must agree on the types of {mismatched_keys} to agree on a hash"
        )
    right_aliases = {key: f"_right_{key}" for key in keys}
    same_hash = (
        f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(right_aliases.values())})"
    )
    condition = " AND ".join(
        [same_hash, *(f"{key} = {alias}" for key, alias in right_aliases.items())]
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def join_in_groups(rows: DataFrame, match: JoinSpec) -> DataFrame:
    """Left-join rows that have a ``GROUP_COLUMN`` hash. Chained calls shuffle the rows only once.

    The keys are compared with range predicates, because equality predicates would make Spark
    reshuffle on them. Each group is processed by a single task, so no group may be skewed.
    """
    right_aliases = {key: f"_right_{key}" for key in [GROUP_COLUMN, *match.keys]}
    key_conditions = (
        f"{key} >= {right_aliases[key]} AND {key} <= {right_aliases[key]}"
        for key in match.keys
    )
    condition = " AND ".join(
        [f"{GROUP_COLUMN} = {right_aliases[GROUP_COLUMN]}", *key_conditions]
    )
    right = match.rows.withColumn(GROUP_COLUMN, match.group).withColumnsRenamed(
        right_aliases
    )
    return rows.join(right, F.expr(condition), "left").drop(*right_aliases.values())


def left_join_all(
    rows: DataFrame, group_hash: Column, *specs: JoinSpec
) -> list[DataFrame]:
    """Left-join the rows with every spec. The full result is the union of the returned DataFrames.

    Each input is first counted per group, so it should be cheap to read twice. The product of the
    counts is an upper bound on a group's output. Regular groups are shuffled once and form the
    first DataFrame. Any hot groups use a tiled join and form a second, evenly partitioned one.
    """
    specs = [spec._replace(rows=spec.rows.dropna(subset=spec.keys)) for spec in specs]
    hashes_by_side = (
        side.rows.select(side.group.alias("_crowd"), F.lit(index).alias("side"))
        for index, side in enumerate([*specs, JoinSpec(rows, [], group_hash)])
    )
    counts = {f"n_{n}": F.count_if(F.col("side") == n) for n in range(len(specs) + 1)}
    max_output_rows = reduce(
        operator.mul, (F.greatest(name, F.lit(1.0)) for name in counts)
    )
    hot_hashes, metrics = stage_with_metrics(
        reduce(DataFrame.union, hashes_by_side)
        .groupBy("_crowd")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .filter(max_output_rows > get_skew_threshold(rows.sparkSession)),
        n=F.count("*"),
        **{name: F.sum(name) for name in counts},
    )
    if not metrics["n"]:
        return [
            reduce(
                join_in_groups, specs, rows.withColumn(GROUP_COLUMN, group_hash)
            ).drop(GROUP_COLUMN)
        ]

    hot_keys, pending_joins = HotKeys(hot_hashes), []
    regular_df, hot_df = hot_keys.split(rows, group_hash)
    regular_df = regular_df.withColumn(GROUP_COLUMN, group_hash)
    for index, spec in enumerate(specs):
        regular_right, hot_right = hot_keys.split(spec.rows, spec.group)
        regular_df = join_in_groups(regular_df, spec._replace(rows=regular_right))
        pending_joins.append((metrics[f"n_{index}"], spec._replace(rows=hot_right)))
    regular_df = regular_df.drop(GROUP_COLUMN)
    # Join the largest input last, since every intermediate result is materialized.
    for n_rows, spec in sorted(pending_joins, key=operator.itemgetter(0)):
        if n_rows:
            hot_df = _tiled_left_join(hot_df, spec)
    return [
        regular_df,
        regular_df.limit(0).unionByName(hot_df, allowMissingColumns=True),
    ]


def _tiled_left_join(rows: DataFrame, match: JoinSpec) -> DataFrame:
    # Row IDs spread exact duplicates across tiles. Materialize them so they are stable on retry.
    left, right = run_concurrently(
        rows.sparkSession,
        lambda: stage(rows.withColumn("_left_serial", F.monotonically_increasing_id())),
        lambda: stage(
            match.rows.withColumn("_right_serial", F.monotonically_increasing_id())
        ),
    )
    tile_rows = math.isqrt(get_skew_threshold(rows.sparkSession)) // 2 + 1
    unmatched = equi_join(
        left, right.select(match.keys).distinct(), match.keys, "left_anti"
    )
    return (
        tiled_join(left, right, match.keys, tile_rows)
        .unionByName(unmatched, allowMissingColumns=True)
        .drop("_left_serial", "_right_serial")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int
) -> DataFrame:
    """Inner-join by salting both sides into tiles of about ``tile_rows`` rows from each side.

    AQE would size partitions by the inputs, so the number of tasks is set from the number of
    output pairs instead. Exact duplicate rows get the same salt.
    """
    left_counts = left.groupBy(keys).agg(F.count("*").alias("_n_left"))
    right_counts = right.groupBy(keys).agg(F.count("*").alias("_n_right"))
    key_counts, metrics = stage_with_metrics(
        left_counts.join(right_counts, keys),
        n_pairs=F.expr("sum(double(_n_left) * _n_right)"),
    )
    n_tasks = min(int(metrics["n_pairs"] or 0) // PAIRS_PER_TASK, MAX_TASKS)
    n_tasks = max(n_tasks, shuffle_partitions(left.sparkSession))
    salted_keys = [*keys, "_left", "_right"]

    def salt_and_replicate(
        rows: DataFrame, own_side: str, other_side: str
    ) -> DataFrame:
        n_own_salts, n_other_salts = (
            F.ceil(F.col(f"_n{side}") / tile_rows) for side in (own_side, other_side)
        )
        own_salt = F.pmod(F.xxhash64(*rows.columns), n_own_salts).alias(own_side)
        other_salts = F.explode(F.sequence(F.lit(0), n_other_salts - 1)).alias(
            other_side
        )
        salted = equi_join(rows, key_counts, keys).select(
            *rows.columns, own_salt, other_salts
        )
        return salted.repartition(n_tasks, *salted_keys)

    pairs = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), salted_keys
    )
    return pairs.drop("_left", "_right")
