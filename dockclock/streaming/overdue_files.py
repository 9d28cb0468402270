"""Alerts on RAW files that are not loaded or processed within the default SLA target.

The alert table stores the deadline of every file not known to have been cleared on time. Overdue
status is evaluated at read time, so a file can become overdue without a new event.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dockclock.flow.backlog import TRACKING_KEY, get_clearing_events, tracking_name
from dockclock.functions.clock import truncate_to_hour, add_hours, timestamp_ntz_literal
from dockclock.functions.figures import sla_breach_hours
from dockclock.operators.skew import equi_join
from dockclock.operators.staging import raw_scans
from dockclock.sources.keyed_table import KeyedTable
from dockclock.sources.schemas import TEXT, TIME, schema_of
from dockclock.sources.scratch import stage
from dockclock.streaming.job import StreamJob, build_idempotent_sink

# Tracks the earliest arrival per path and, with a null path, the earliest clearing event per name.
FIRST_SEEN_KEYS = [*TRACKING_KEY, "path"]
FIRST_SEEN_SCHEMA = schema_of(tenant=TEXT, name=TEXT, path=TEXT, seen_at=TIME)
ALERT_SCHEMA = schema_of(
    tenant=TEXT, path=TEXT, arrived_at=TIME, due_at=TIME, cleared_at=TIME
)


class OverdueFiles(StreamJob):
    """Tracks overdue files across the arrival, load and step streams.

    Files are matched to clearing events with a join rather than per-key state, because a name
    shared by many files would become a hot key.
    """

    name = "overdue_files"

    def writers(self) -> dict[str, DataStreamWriter]:
        arrivals = raw_scans(self.feed["file_inventory"], self.rules).select(
            "tenant",
            tracking_name("path", self.rules),
            "path",
            F.expr("created_at AS seen_at"),
        )
        clearing_events = get_clearing_events(
            self.feed["load_log"], self.feed["step_log"], self.rules
        )
        events = arrivals.union(
            clearing_events.selectExpr(*TRACKING_KEY, "NULL", "cleared_at")
        )
        first_seen_table = KeyedTable(
            self.store, "firsts", FIRST_SEEN_SCHEMA, FIRST_SEEN_KEYS, by_tenant=True
        )
        alerts_table = self._alerts()

        def upsert_batch(batch_df: DataFrame) -> None:
            first_seen = stage(
                _merge_first_seen(
                    first_seen_table.lookup(batch_df.select(*TRACKING_KEY)), batch_df
                )
            )
            # Write alerts first: the batch is replayed until the first-seen table is committed.
            alerts_table.upsert(
                self._revised_alerts(first_seen), removed=~F.col("stands")
            )
            first_seen_table.upsert(
                first_seen.filter("seen_at IS DISTINCT FROM stored_at")
            )

        return {"alerts": build_idempotent_sink(events, first_seen_table, upsert_batch)}

    def result(self, now: datetime | None = None) -> DataFrame:
        """Return ``open`` and ``cleared_late`` files overdue at ``now`` (default: current time)."""
        status = F.when(F.isnull("cleared_at"), "open").otherwise("cleared_late")
        is_overdue = F.col("due_at") <= timestamp_ntz_literal(now or datetime.now())
        return self._alerts().read().filter(is_overdue).withColumn("status", status)

    def _revised_alerts(self, first_seen: DataFrame) -> DataFrame:
        """Return files whose timestamps changed and that need an alert or previously had one."""
        arrivals = first_seen.filter(F.isnotnull("path")).selectExpr(
            *FIRST_SEEN_KEYS, "seen_at AS arrived_at", "stored_at AS arrived_before"
        )
        clearing_events = first_seen.filter(F.isnull("path")).selectExpr(
            *TRACKING_KEY, "seen_at AS cleared_at", "stored_at AS cleared_before"
        )
        return (
            equi_join(arrivals, clearing_events, TRACKING_KEY, "left")
            .filter(
                "NOT (arrived_at <=> arrived_before AND cleared_at <=> cleared_before)"
            )
            .withColumn("stands", self._not_in_time("arrived_at", "cleared_at"))
            .filter(
                F.col("stands") | self._not_in_time("arrived_before", "cleared_before")
            )
            .withColumn("due_at", self._due_at("arrived_at"))
        )

    def _due_at(self, arrived_col: str) -> Column:
        return add_hours(
            truncate_to_hour(arrived_col),
            sla_breach_hours(self.rules.default_target_days),
        )

    def _not_in_time(self, arrived_col: str, cleared_col: str) -> Column:
        open_or_late = F.isnull(cleared_col) | (
            F.col(cleared_col) >= self._due_at(arrived_col)
        )
        return F.isnotnull(arrived_col) & open_or_late

    def _alerts(self) -> KeyedTable:
        return KeyedTable(self.store, "alerts", ALERT_SCHEMA, ["tenant", "path"])


def _merge_first_seen(stored_events: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the earliest ``seen_at`` per key, with the previous value as ``stored_at``."""
    return (
        stored_events.withColumn("stored_at", F.col("seen_at"))
        .unionByName(batch_df, allowMissingColumns=True)
        .groupBy(*FIRST_SEEN_KEYS)
        .agg(F.min("seen_at").alias("seen_at"), F.min("stored_at").alias("stored_at"))
    )
