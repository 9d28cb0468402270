"""Alerts on bursts of failed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dockclock.operators.staging import attempt_failed
from dockclock.sources.keyed_table import KeyedTable
from dockclock.sources.schemas import LONG, TEXT, TIME, schema_of
from dockclock.streaming.job import StreamJob, build_idempotent_sink

SCHEMA = schema_of(tenant=TEXT, window_start=TIME, n_attempts=LONG, n_failed=LONG)

# Alert when a tenant reaches both the failure count and failure rate thresholds in one window.
WINDOW, SLIDE = "6 hours", "1 hour"
MIN_FAILURES = 3
MIN_FAILED_PCT = 15


class LoadFailures(StreamJob):
    """Raises an alert per tenant and sliding window.

    An alert is retracted if later rows bring the failure rate below the threshold.
    """

    name = "load_failures"

    def writers(self) -> dict[str, DataStreamWriter]:
        attempts = self.feed["load_log"].filter(F.isnotnull("load_start"))
        # Failure counts never decrease, so a window below MIN_FAILURES has no alert to retract.
        windows = (
            self.feed.first_sightings(attempts)
            .groupBy("tenant", F.window("load_start", WINDOW, SLIDE))
            .agg(
                F.count("*").alias("n_attempts"),
                F.count_if(attempt_failed()).alias("n_failed"),
            )
            .filter(F.col("n_failed") >= MIN_FAILURES)
            .withColumn("window_start", F.col("window.start"))
        )
        below_threshold = F.col("n_failed") * 100 < F.col("n_attempts") * MIN_FAILED_PCT
        table = self._table()
        return {
            "alerts": build_idempotent_sink(
                windows, table, lambda df: table.upsert(df, below_threshold)
            )
        }

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self._table().read()

    def _table(self) -> KeyedTable:
        return KeyedTable(self.store, "alerts", SCHEMA, ["tenant", "window_start"])
