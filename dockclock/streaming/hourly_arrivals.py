"""Streaming counts and byte totals of landed files per tenant, zone and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dockclock.functions.clock import truncate_to_hour, add_hours
from dockclock.functions.text import normalize_text
from dockclock.sources.keyed_table import KeyedTable
from dockclock.sources.schemas import LONG, TEXT, TIME, schema_of
from dockclock.streaming.job import StreamJob, build_idempotent_sink

KEYS = ["tenant", "zone_name", "hour_start"]
SCHEMA = schema_of(
    tenant=TEXT,
    zone_name=TEXT,
    hour_start=TIME,
    n_rows=LONG,
    total_bytes=LONG,
    n_late=LONG,
)

# A scan is late if it is recorded more than this many hours after the file was created.
LATE_AFTER_HOURS = 24


class HourlyArrivals(StreamJob):
    """Counts distinct scans by file creation hour, no matter how late they arrive."""

    name = "hourly_arrivals"

    def writers(self) -> dict[str, DataStreamWriter]:
        scans = self.feed["file_inventory"].filter(F.isnotnull("created_at"))
        is_late = F.col("recorded_at") > add_hours("created_at", LATE_AFTER_HOURS)
        hourly_metrics = (
            self.feed.first_sightings(scans)
            .withColumns(
                {
                    "zone_name": normalize_text("zone_name"),
                    "hour_start": truncate_to_hour("created_at"),
                }
            )
            .groupBy(*KEYS)
            .agg(
                F.count("*").alias("n_rows"),
                F.coalesce(F.sum("file_size"), F.lit(0)).alias("total_bytes"),
                F.count_if(is_late).alias("n_late"),
            )
        )
        table = self._table()
        return {"hours": build_idempotent_sink(hourly_metrics, table, table.upsert)}

    def result(self) -> DataFrame:
        """Return the metrics for every hour processed so far."""
        return self._table().read()

    def _table(self) -> KeyedTable:
        return KeyedTable(self.store, "hours", SCHEMA, KEYS)
