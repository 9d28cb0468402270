"""Tickets for copy and decompress steps that log no output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dockclock.functions.text import normalize_text
from dockclock.keys import DATASET_KEY
from dockclock.operators.lineage import filter_functions
from dockclock.operators.staging import with_step_paths
from dockclock.operators.tenants import active_tenants
from dockclock.sources.schemas import LONG, SCHEMAS, TEXT, TIME, schema_of
from dockclock.streaming.job import StreamJob

TICKET_KEY = [*DATASET_KEY, "function_name", "in_path", "started_at"]
SCHEMA = schema_of(
    tenant=TEXT,
    dataset_id=LONG,
    function_name=TEXT,
    in_path=TEXT,
    started_at=TIME,
    dataset_name=TEXT,
)


class BrokenSteps(StreamJob):
    """Appends one ticket per broken step of an active tenant, enriched with the dataset name."""

    name = "broken_steps"

    def writers(self) -> dict[str, DataStreamWriter]:
        broken_steps = (
            filter_functions(self.feed["step_log"], self.rules.repair_functions)
            .filter("out_folder IS NULL OR out_name IS NULL")
            .transform(active_tenants, self.feed.tables["tenants"])
        )
        is_incomplete = F.expr(
            "in_folder IS NULL OR in_name IS NULL OR started_at IS NULL"
        )
        datasets = self.feed.tables["datasets"]
        names = datasets.groupBy(DATASET_KEY).agg(
            F.min("dataset_name").alias("dataset_name")
        )
        tickets = (
            with_step_paths(broken_steps.filter(~is_incomplete), self.rules)
            .withColumn("function_name", normalize_text("function_name"))
            .select(*TICKET_KEY)
            .transform(self.feed.first_sightings)
            .join(names, DATASET_KEY, "left")
        )
        return {
            "tickets": self._appending(tickets, "tickets"),
            "quarantine": self._appending(
                broken_steps.filter(is_incomplete), "quarantine"
            ),
        }

    def result(self) -> DataFrame:
        """Return all tickets written so far."""
        return self._appended("tickets", SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return broken steps that have no ticket because their input or start time is missing."""
        return self._appended("quarantine", SCHEMAS["step_log"])
