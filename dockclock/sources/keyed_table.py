"""A merge-on-read Parquet table that supports upserts by key.

Each update writes only the changed rows to a new versioned directory, and reads return the latest
row per key. A directory becomes visible once Spark commits it, so an interrupted write leaves the
previous version readable. To keep reads fast, updates periodically compact the preceding small
directories. Superseded directories are no longer read and can be archived.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dockclock.operators.sieve import prefilter_by_keys
from dockclock.operators.tenants import filter_tenants
from dockclock.sources import filesystem
from dockclock.sources.schemas import FLAG, empty_frame
from dockclock.sources.scratch import stage_with_metrics
from dockclock.sources.store import Store

REMOVED, VERSION = "_removed", "_version"


class Part(NamedTuple):
    """A directory containing the merged changes from versions ``first`` through ``last``."""

    last: int
    first: int

    @property
    def name(self) -> str:
        """The directory name."""
        return f"{self.last:010d}-since-{self.first}"


class KeyedTable:
    """A single-writer table with one row per key, using null-safe key equality.

    Without ``keys``, the table is append-only and the writer must avoid duplicates. Set
    ``by_tenant`` on tables used for lookups to partition them by tenant and sort them by key.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        keys: list[str] | None = None,
        fan_in: int = 8,
        by_tenant: bool = False,
    ):
        self.schema = schema
        self.keys = keys or []
        self.values = [column for column in schema.names if column not in self.keys]
        self._stored_schema = StructType([*schema, StructField(REMOVED, FLAG)])
        self._store = store.section(name)
        self._fan_in = fan_in
        self._by_tenant = by_tenant
        self._parts = self._committed_parts()

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first commit."""
        return self._parts[-1].last if self._parts else -1

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current(self._history(self._parts))

    def lookup(self, keys_df: DataFrame, predicate: Column | bool = True) -> DataFrame:
        """Return current rows matching ``keys_df``, which contains a subset of the key columns.

        ``predicate`` is pushed down so the scan can skip files. If it is true for one version of a
        row, it must be true for all later versions. Very few non-matching rows are shuffled.
        """
        history = self._history(self._parts).filter(F.lit(predicate))
        if self._by_tenant and self._parts:
            history = _prune_to_key_range(history, keys_df, self.keys[1])
        history = prefilter_by_keys(history, keys_df, keys_df.columns)
        join_key = F.struct(*keys_df.columns)
        distinct_keys = keys_df.distinct().select(join_key.alias("_wanted"))
        return self._current(
            history.join(distinct_keys, join_key == F.col("_wanted"), "left_semi")
        )

    def upsert(self, rows: DataFrame, removed: Column | bool = False) -> None:
        """Upsert ``rows``, which must be unique by key, deleting keys where ``removed`` is true."""
        version = self.version + 1
        changes = rows.select(*self.schema.names, F.lit(removed).alias(REMOVED))
        parts_to_merge = self._due_for_merging()
        if parts_to_merge:
            versioned_changes = changes.withColumn(VERSION, F.lit(version))
            changes = self._net_effect(
                self._history(parts_to_merge).union(versioned_changes)
            )
        self._commit(
            changes,
            Part(version, parts_to_merge[0].first if parts_to_merge else version),
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        snapshot = rows.select(*self.schema.names, F.lit(False).alias(REMOVED))
        self._commit(snapshot, Part(self.version + 1, 0))

    def clear(self) -> None:
        """Remove all rows from the table."""
        self.replace(empty_frame(self._store.spark, self.schema))

    def _commit(self, rows: DataFrame, new_part: Part) -> None:
        if self._by_tenant:
            self._store.write_by_tenant(new_part.name, rows, order=self.keys[1:])
        else:
            self._store.write(new_part.name, rows)
        self._parts = [
            *(part for part in self._parts if part.last < new_part.first),
            new_part,
        ]

    def _due_for_merging(self) -> list[Part]:
        """Select parts to merge, using tiered compaction to limit write amplification."""
        sizes = [part.last - part.first + 1 for part in self._parts]
        start = len(sizes)
        tier_size = 1
        parts_per_tier = self._fan_in - 1
        while (
            start >= parts_per_tier
            and max(sizes[start - parts_per_tier : start]) <= tier_size
        ):
            start = start - parts_per_tier
            tier_size = tier_size * self._fan_in
        return self._parts[start:]

    def _history(self, parts: list[Part]) -> DataFrame:
        if not parts:
            return empty_frame(self._store.spark, self._stored_schema)
        read = self._store.read_by_tenant if self._by_tenant else self._store.read
        part_dfs = (
            read(part.name, self._stored_schema).withColumn(VERSION, F.lit(part.last))
            for part in parts
        )
        return reduce(DataFrame.union, part_dfs)

    def _current(self, history: DataFrame) -> DataFrame:
        latest_rows = self._net_effect(history) if len(self._parts) > 1 else history
        return latest_rows.filter(f"{REMOVED} IS NOT TRUE").select(self.schema.names)

    def _net_effect(self, history: DataFrame) -> DataFrame:
        if not self.keys:
            return history.drop(VERSION)
        latest_row = F.max_by(F.struct(*self.values, REMOVED), VERSION).alias("_row")
        return history.groupBy(self.keys).agg(latest_row).select(*self.keys, "_row.*")

    def _committed_parts(self) -> list[Part]:
        spark, parts = self._store.spark, []
        names = filesystem.list_children(spark, self._store.folder)
        all_parts = [
            Part(*map(int, name.split("-since-")))
            for name in names
            if "-since-" in name
        ]
        for part in sorted(all_parts, reverse=True):
            is_active = not parts or part.last < parts[0].first
            if is_active and filesystem.is_committed(
                spark, self._store.path(part.name)
            ):
                parts.insert(0, part)
        return parts


def _prune_to_key_range(
    stored_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Prune other tenants' partitions and skip row groups outside the requested key range."""
    key_ranges = keys_df.groupBy("tenant").agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    tenants, bounds = stage_with_metrics(
        key_ranges, low=F.min("low"), high=F.max("high")
    )
    in_range = F.col(key).between(bounds["low"], bounds["high"]) | F.isnull(key)
    return filter_tenants(stored_df.filter(in_range), tenants)
