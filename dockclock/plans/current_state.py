"""Current-state tables, maintained by incremental batch upserts.

Both merges use only min and max aggregates, so batch order, batch boundaries and duplicates do not
affect the result. The merges are idempotent: replaying a batch writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.functions.paths import canonical_path
from dockclock.functions.text import normalize_text
from dockclock.operators.staging import LOAD_KEY, attempts_as_loads, collapse_loads
from dockclock.session import run_concurrently
from dockclock.sources.keyed_table import KeyedTable
from dockclock.sources.schemas import LONG, TEXT, TIME, schema_of
from dockclock.sources.store import Store

LOAD_SCHEMA = schema_of(
    tenant=TEXT,
    path=TEXT,
    file_size=LONG,
    source_file_name=TEXT,
    map_name=TEXT,
    records_written=LONG,
    load_start=TIME,
    load_end=TIME,
    last_start=TIME,
)
FILE_SCHEMA = schema_of(
    tenant=TEXT,
    path=TEXT,
    inventory_id=LONG,
    zone_name=TEXT,
    file_size=LONG,
    created_at=TIME,
    recorded_at=TIME,
    first_recorded_at=TIME,
)

# A file's latest scan is the one with the highest values in these columns, compared in order.
SCAN_PRECEDENCE = (
    "recorded_at",
    "inventory_id",
    "created_at",
    "file_size",
    "zone_name",
)


def current_loads(store: Store) -> KeyedTable:
    """Return the loads table: one row per file, aggregated over all its attempts so far."""
    return KeyedTable(store, "current_loads", LOAD_SCHEMA, LOAD_KEY, by_tenant=True)


def current_inventory(store: Store) -> KeyedTable:
    """Return the inventory table: one row per path, from its latest scan."""
    return KeyedTable(
        store, "current_inventory", FILE_SCHEMA, ["tenant", "path"], by_tenant=True
    )


def merge_load_batch(
    store: Store, attempts: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Merge rows of the load log into ``current_loads``."""
    _upsert_batch(
        current_loads(store), attempts_as_loads(attempts, rules), collapse_loads
    )


def merge_scan_batch(
    store: Store, scans: DataFrame, batch_name: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Merge inventory rows into ``current_inventory``, quarantining those with a null path."""
    valid_scans = scans.filter(F.isnotnull("path")).withColumns(
        {
            "path": canonical_path("path", rules),
            "zone_name": normalize_text("zone_name"),
            "first_recorded_at": F.col("recorded_at"),
        }
    )
    invalid_scans = scans.filter(F.isnull("path"))
    run_concurrently(
        store.spark,
        lambda: _upsert_batch(
            current_inventory(store),
            valid_scans.select(*FILE_SCHEMA.names),
            newest_scans,
        ),
        lambda: store.write(
            f"quarantine/current_inventory/batch={batch_name}", invalid_scans
        ),
    )


def newest_scans(files: DataFrame, *more: Column) -> DataFrame:
    """Return the latest scan for each path, with the time the path was first recorded."""
    latest_scan = F.max(F.struct(*SCAN_PRECEDENCE)).alias("newest")
    return (
        files.groupBy("tenant", "path")
        .agg(latest_scan, F.min("first_recorded_at").alias("first_recorded_at"), *more)
        .select("*", "newest.*")
        .drop("newest")
    )


def _upsert_batch(
    table: KeyedTable, batch_df: DataFrame, aggregate_fn: Callable[..., DataFrame]
) -> None:
    """Merge the batch with the stored rows and upsert only those that are new or changed."""
    values = F.struct(*table.values)
    existing = table.lookup(batch_df.select(*table.keys)).withColumn("stored", values)
    combined = existing.unionByName(batch_df, allowMissingColumns=True)
    merged = aggregate_fn(combined, F.max("stored").alias("stored"))
    table.upsert(merged.filter(~values.eqNullSafe(F.col("stored"))))
