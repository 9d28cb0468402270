"""Join, tiling and sampling helpers that keep task sizes bounded under key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.operators.skew import equi_join
from dockclock.session import shuffle_partitions
from dockclock.sources.scratch import stage

OutputColumnsFn = Callable[[Column], dict[str, Column]]

TILE_KEY = ["probe_block", "entry_block"]
SALTS_PER_TASK = 4


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that distinguishes documents even if their ids are duplicated or null."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)


def struct_field_outputs(names: Iterable[str]) -> OutputColumnsFn:
    """Return a function that extracts the named struct fields as output columns."""
    return lambda struct: {name: struct[name] for name in names}


def add_derived_columns(
    df: DataFrame, value: Column, output_fn: OutputColumnsFn
) -> DataFrame:
    """Evaluate ``value`` once per row and add the columns that ``output_fn`` derives from it."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, value)
        .withColumns(output_fn(F.col(temp_col)))
        .drop(temp_col)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    output_fn: OutputColumnsFn,
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns ``output_fn`` derives from each match (or null).

    ``on`` maps the unique key of ``lookup_df`` to expressions over ``df``. The join is null-safe.
    """
    match_col = temp_column_name()
    key_cols = {key: temp_column_name() for key in on}
    keyed = df.withColumns({key_cols[key]: value for key, value in on.items()})
    condition = [
        F.col(key_col).eqNullSafe(F.col(match_col)[key])
        for key, key_col in key_cols.items()
    ]
    joined = keyed.join(
        lookup_df.select(F.struct("*").alias(match_col)), condition, "left"
    )
    return joined.withColumns(output_fn(F.col(match_col))).drop(
        match_col, *key_cols.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    spread_by: str,
    output_fn: OutputColumnsFn,
) -> DataFrame:
    """Run ``lookup_join`` on skewed keys, salting them with a hash of ``spread_by``.

    Each lookup row is replicated once per salt that occurs with its key. The replicas are staged
    so that Spark knows their size and can avoid shuffling ``df`` if they fit in a broadcast.
    """
    n_salts = SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
    salted_on = {**on, "salt": F.pmod(F.xxhash64(spread_by), F.lit(n_salts))}
    salted_keys = df.select(
        *(value.alias(f"asked_{key}") for key, value in salted_on.items())
    )
    condition = [F.col(key).eqNullSafe(F.col(f"asked_{key}")) for key in on]
    replicated = lookup_df.join(salted_keys.distinct(), condition).selectExpr(
        *lookup_df.columns, "asked_salt AS salt"
    )
    return lookup_join(df, stage(replicated), salted_on, output_fn)


def in_tiles(
    records: DataFrame, keys: list[str], spread_by: str, tile_rows: int
) -> DataFrame:
    """Add the ``TILE_KEY`` columns so that each probe-entry pair of a key is in exactly one tile.

    ``is_probe`` distinguishes probes from entries. A tile has up to about ``tile_rows`` of each.
    """

    def count_blocks(predicate: str) -> Column:
        return F.ceil(F.count_if(F.expr(predicate)) / tile_rows)

    def select_by_side(probe_expr: str, entry_expr: str) -> Column:
        return F.expr(f"if(is_probe, {probe_expr}, {entry_expr})")

    hot_keys = stage(
        records.groupBy(*keys)
        .agg(
            count_blocks("is_probe").alias("n_probe"),
            count_blocks("NOT is_probe").alias("n_entry"),
        )
        .filter("n_probe > 1 OR n_entry > 1")
    )
    with_counts = equi_join(records, hot_keys, keys, "left").fillna(
        1, ["n_probe", "n_entry"]
    )
    replicated = with_counts.filter("n_probe > 0 AND n_entry > 0").select(
        *records.columns,
        F.pmod(F.xxhash64(spread_by), select_by_side("n_probe", "n_entry")).alias(
            "own"
        ),
        F.explode(F.sequence(F.lit(0), select_by_side("n_entry", "n_probe") - 1)).alias(
            "visited"
        ),
    )
    return replicated.select(
        *records.columns,
        select_by_side("own", "visited").alias("probe_block"),
        select_by_side("visited", "own").alias("entry_block"),
    )


def apply_per_tile(
    records: DataFrame,
    keys: list[str],
    tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn(probes, entries)`` to each size-bounded group of records."""

    def process_tile(group: pa.Table) -> pa.Table:
        is_probe = group["is_probe"].to_numpy()
        return tile_fn(group.filter(is_probe), group.filter(~is_probe))

    # Set the partition count explicitly: AQE coalesces by byte size, which understates this work.
    partitioned = records.repartition(shuffle_partitions(records.sparkSession), *keys)
    return partitioned.groupBy(*keys).applyInArrow(process_tile, schema)


def bounded_sample(df: DataFrame, fraction: Column | float, limit: int) -> DataFrame:
    """Sample about ``fraction`` of the distinct rows, up to ``limit``, adding a random ``ticket``.

    The sample depends only on row values, not on row order or partitioning.
    """
    sampled = df.withColumn("ticket", uniform(*df.columns)).filter(
        F.col("ticket") < fraction
    )
    return sampled.distinct().orderBy("ticket").limit(limit)
