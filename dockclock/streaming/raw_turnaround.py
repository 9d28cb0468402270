"""Compute turnaround incrementally by joining RAW landings to finished loads of the same path.

Past events are stored in a table and matched to each micro-batch with a batch join. Spark's
stream-stream join would keep all events for a path in one state partition indefinitely, whereas a
batch join can split a skewed path across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dockclock.functions.clock import (
    day_bucket,
    count_hour_boundaries,
    landed_at,
    add_days,
    timestamp_ntz_literal,
)
from dockclock.keys import FILE_KEY
from dockclock.operators.skew import equi_join
from dockclock.operators.staging import load_attempts, raw_scans
from dockclock.sources.keyed_table import KeyedTable
from dockclock.sources.schemas import FLAG, LONG, TEXT, TIME, schema_of
from dockclock.sources.scratch import stage
from dockclock.streaming.job import StreamJob, build_idempotent_sink

EVENT_SCHEMA = schema_of(tenant=TEXT, path=TEXT, moment=TIME, is_landing=FLAG)
PAIR_SCHEMA = schema_of(
    tenant=TEXT, path=TEXT, landed_at=TIME, load_end=TIME, turnaround_hours=LONG
)

# A load that ends more than this many days after a landing belongs to another delivery.
HORIZON_DAYS = 31


class RawTurnaround(StreamJob):
    """Appends each landing-load pair exactly once, regardless of which event arrives first."""

    name = "raw_turnaround"

    def writers(self) -> dict[str, DataStreamWriter]:
        arrival_time = landed_at("created_at", "modified_at", self.rules)
        landings = raw_scans(self.feed["file_inventory"], self.rules).select(
            *FILE_KEY, arrival_time.alias("moment"), F.lit(True).alias("is_landing")
        )
        finished_loads = load_attempts(
            self.feed["load_log"].filter(F.isnotnull("load_end")), self.rules
        )
        events = landings.union(
            finished_loads.select(*FILE_KEY, "load_end", F.lit(False))
        )
        events_table = KeyedTable(self.store, "events", EVENT_SCHEMA)
        pairs_table = self._pairs()

        def upsert_batch(batch_df: DataFrame) -> None:
            min_event_time = timestamp_ntz_literal(
                batch_df.agg(F.min("moment")).first()[0]
            )
            within_lookback = F.col("moment") >= add_days(min_event_time, -HORIZON_DAYS)
            all_events = stage(
                _flag_new_events(
                    events_table.lookup(batch_df.select(FILE_KEY), within_lookback),
                    batch_df,
                )
            )
            # If the job stopped between the two writes, the pairs table is one version ahead.
            if pairs_table.version == events_table.version:
                new_events = all_events.filter("is_new")
                stored_events = all_events.filter("NOT is_new")
                pairs_table.upsert(
                    join_landings_to_finishes(new_events, all_events).union(
                        join_landings_to_finishes(stored_events, new_events)
                    )
                )
            events_table.upsert(all_events.filter("is_new"))

        return {"pairs": build_idempotent_sink(events, events_table, upsert_batch)}

    def result(self) -> DataFrame:
        """Return all landing-load pairs matched so far."""
        return self._pairs().read()

    def _pairs(self) -> KeyedTable:
        return KeyedTable(self.store, "pairs", PAIR_SCHEMA)


def join_landings_to_finishes(
    left_events: DataFrame, right_events: DataFrame
) -> DataFrame:
    """Join the landings in ``left_events`` to the finished loads in ``right_events``.

    The join key includes a date bucket, so a path that is reused for years is not compared against
    its entire history.
    """
    horizon = add_days("landed_at", HORIZON_DAYS)
    buckets = F.array(
        day_bucket("landed_at", HORIZON_DAYS), day_bucket(horizon, HORIZON_DAYS)
    )
    landings = left_events.filter("is_landing").selectExpr(
        *FILE_KEY, "moment AS landed_at"
    )
    finished_loads = right_events.filter("NOT is_landing").selectExpr(
        *FILE_KEY, "moment AS load_end"
    )
    candidate_pairs = equi_join(
        landings.withColumn("block", F.explode(buckets)),
        finished_loads.withColumn("block", day_bucket("load_end", HORIZON_DAYS)),
        [*FILE_KEY, "block"],
    )
    pairs = candidate_pairs.filter(
        F.col("load_end").between(F.col("landed_at"), horizon)
    )
    return pairs.withColumn(
        "turnaround_hours", count_hour_boundaries("landed_at", "load_end")
    )


def _flag_new_events(stored_events: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Union and deduplicate the events, setting ``is_new`` on those not already stored."""
    all_events = stored_events.selectExpr("*", "false AS is_new").union(
        batch_df.selectExpr("*", "true")
    )
    return all_events.groupBy(EVENT_SCHEMA.names).agg(
        F.bool_and("is_new").alias("is_new")
    )
