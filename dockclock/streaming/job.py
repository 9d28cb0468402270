"""Shared file source, checkpointing and sinks for the streaming jobs.

Log rows can arrive weeks late and must still be counted, so no job sets an event-time watermark.
State is stored in RocksDB, where it can exceed executor memory, and is checkpointed so that a job
resumes from the last completed batch after a restart or executor loss.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.sources.keyed_table import KeyedTable
from dockclock.sources.schemas import SCHEMAS, empty_frame
from dockclock.sources.scratch import scratch_scope
from dockclock.sources.store import Store
from dockclock.sources.tables import Tables

STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark ignores files modified more than a week before the newest file.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """Job inputs: logs streamed from Parquet in ``<folder>/<log name>/``, plus static tables."""

    tables: Tables
    folder: str
    # Caps a single task's input per batch, even if every row is a duplicate of the same record.
    bytes_per_batch: int = 2**31
    # Cannot be changed after the job's first run. Defaults to the session's shuffle partitions.
    state_partitions: int | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.tables.spark.readStream.schema(SCHEMAS[name])
            .options(maxBytesPerTrigger=self.bytes_per_batch, maxFileAge=MAX_FILE_AGE)
            .parquet(f"{self.folder}/{name}")
        )

    def first_sightings(self, df: DataFrame) -> DataFrame:
        """Deduplicate the stream on all columns, storing only a 32-byte hash per row in state."""
        row_json = F.to_json(
            F.struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        )
        hashed_df = df.withColumn("_digest", F.unhex(F.sha2(row_json, 256)))
        return hashed_df.dropDuplicates(["_digest"]).select(df.columns)


class StreamJob(ABC):
    """Base class for jobs that update tables from a feed, each in its own store subfolder."""

    name: str

    def __init__(self, feed: Feed, store: Store, rules: Rules = DEFAULT_RULES):
        self.feed = feed
        self.store = store.section(self.name)
        self.rules = rules

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start or resume the queries with the given trigger, e.g. ``processingTime="1 minute"``."""
        conf = self.store.spark.conf
        settings = {
            name: conf.get(name, default) for name, default in STATE_DEFAULTS.items()
        }
        if self.feed.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.feed.state_partitions)
        with _temporary_conf(self.store.spark, settings):
            return [
                writer.option("checkpointLocation", self.store.path(f"progress/{name}"))
                .trigger(**trigger)
                .start()
                for name, writer in self.writers().items()
            ]

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, and stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _appending(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Build a Parquet sink that appends each row to a table exactly once."""
        return df.writeStream.format("parquet").option("path", self.store.path(name))

    def _appended(self, name: str, schema: StructType) -> DataFrame:
        if not self.store.has(name):
            return empty_frame(self.store.spark, schema)
        return self.store.read(name, schema)


def build_idempotent_sink(
    df: DataFrame, table: KeyedTable, write_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a sink that calls ``write_batch`` to commit one table version per micro-batch.

    Spark may replay the last batch after a restart. If the table has already committed it, the
    batch goes to a no-op sink, because it must still be evaluated to update the streaming state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == table.version + 1:
            with scratch_scope():
                write_batch(batch_df)
        elif batch_id == table.version:
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            raise RuntimeError(
                f"batch {batch_id} does not follow the table's {table.version}"
            )

    return df.writeStream.outputMode("update").foreachBatch(process_batch)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Queries started in the block keep the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
