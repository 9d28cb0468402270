"""Sessionize load attempts by tenant and map.

Spark's session windows require a watermark and sort all attempts for a hot key in one task. This
job instead pre-aggregates attempts into 30-minute tumbling windows, whose attempts always belong to
the same session. Only these partial sessions (at most 48 per map per day) and the stored sessions
need to be sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dockclock.functions.clock import timestamp_ntz_literal
from dockclock.functions.text import normalize_text
from dockclock.sources.keyed_table import KeyedTable
from dockclock.sources.schemas import LONG, TEXT, TIME, schema_of
from dockclock.sources.scratch import stage_with_metrics
from dockclock.streaming.job import StreamJob, build_idempotent_sink

MAP = ["tenant", "map_name"]
TOTALS = ("n_attempts", "n_unfinished", "total_records")
SCHEMA = schema_of(
    tenant=TEXT,
    map_name=TEXT,
    first_start=TIME,
    last_start=TIME,
    **dict.fromkeys(TOTALS, LONG),
)

# Maximum gap between consecutive load starts in the same session.
SESSION_GAP = "30 minutes"


class LoadSessions(StreamJob):
    """Updates sessions incrementally. A late-arriving attempt may extend a session or merge two."""

    name = "load_sessions"

    def writers(self) -> dict[str, DataStreamWriter]:
        attempts = self.feed["load_log"].filter(F.isnotnull("load_start"))
        table = self._table()

        def upsert_batch(batch_df: DataFrame) -> None:
            partial_sessions, metrics = stage_with_metrics(
                build_partial_sessions(batch_df), oldest=F.min("first_start")
            )
            lookback_start = timestamp_ntz_literal(metrics["oldest"]) - F.expr(
                f"INTERVAL {SESSION_GAP}"
            )
            stored_sessions = table.lookup(
                partial_sessions.select(*MAP), F.col("last_start") >= lookback_start
            )
            table.upsert(
                compute_session_changes(stored_sessions, partial_sessions),
                removed=F.col("superseded"),
            )

        return {
            "sessions": build_idempotent_sink(
                self.feed.first_sightings(attempts), table, upsert_batch
            )
        }

    def result(self) -> DataFrame:
        """Return all sessions built so far."""
        return self._table().read()

    def _table(self) -> KeyedTable:
        return KeyedTable(self.store, "sessions", SCHEMA, [*MAP, "first_start"])


def build_partial_sessions(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts into one partial session per tenant, map and 30-minute window."""
    return (
        attempts.withColumn("map_name", normalize_text("map_name"))
        .groupBy(*MAP, F.window("load_start", SESSION_GAP))
        .agg(
            F.min("load_start").alias("first_start"),
            F.max("load_start").alias("last_start"),
            F.count("*").alias("n_attempts"),
            F.count_if(F.isnull("load_end")).alias("n_unfinished"),
            F.coalesce(F.sum("records_written"), F.lit(0)).alias("total_records"),
        )
        .drop("window")
    )


def compute_session_changes(
    stored_sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return new and extended sessions, plus stored ones marked ``superseded`` for deletion."""
    window_spec = Window.partitionBy(*MAP).orderBy("first_start")
    prev_end = F.max("last_start").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.col("first_start") <= prev_end + F.expr(f"INTERVAL {SESSION_GAP}")
    sessionized = (
        stored_sessions.withColumn("is_new", F.lit(False))
        .unionByName(partial_sessions.withColumn("is_new", F.lit(True)))
        .withColumn(
            "opened_at", F.when(within_gap, None).otherwise(F.col("first_start"))
        )
        .withColumn("session_start", F.max("opened_at").over(window_spec))
    )
    updated_sessions = (
        sessionized.groupBy(*MAP, F.col("session_start").alias("first_start"))
        .agg(
            F.max("last_start").alias("last_start"),
            *(F.sum(column).alias(column) for column in TOTALS),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
    )
    superseded_sessions = sessionized.filter(
        "NOT is_new AND first_start != session_start"
    )
    return updated_sessions.selectExpr(*SCHEMA.names, "false AS superseded").union(
        superseded_sessions.selectExpr(*SCHEMA.names, "true AS superseded")
    )
