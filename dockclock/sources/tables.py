"""Read and validate a job's input tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from dockclock.session import run_concurrently
from dockclock.sources import filesystem
from dockclock.sources.schemas import (
    SCHEMAS,
    TEXT,
    check_schema,
    empty_frame,
    schema_of,
)

# Subfolder where ingestion jobs record, per table, the tenants whose rows could not be fetched.
SOURCE_FAILURES = "source_failures"
FAILURE_SCHEMA = schema_of(tenant=TEXT, failed_stage=TEXT, error_text=TEXT)
CONNECT, READ, BUILD = "connect", "read", "build"


class Tables:
    """Input tables by name, such as ``tables["load_log"]``.

    DataFrames passed as overrides take precedence. Other tables are read with their declared schema
    from ``<folder>/<name>.parquet`` (a file or a partitioned folder). Only the tables that a job
    accesses need to exist.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        self.spark = spark
        self._folder = folder
        self._given = overrides

    def __getitem__(self, name: str) -> DataFrame:
        table = self._given.get(name)
        if table is None:
            table = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        return table.select(SCHEMAS[name].names)

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self._folder, **(self._given | overrides))

    def source_failures(self, *names: str) -> DataFrame:
        """Return the per-tenant ingestion failures for the named tables, with their errors."""
        failure_dfs = [
            self._given.get(SOURCE_FAILURES) or empty_frame(self.spark, FAILURE_SCHEMA)
        ]
        for name in names:
            path = f"{self._folder}/{SOURCE_FAILURES}/{name}"
            if (
                self._folder
                and name not in self._given
                and filesystem.exists(self.spark, path)
            ):
                failure_dfs.append(self.spark.read.schema(FAILURE_SCHEMA).parquet(path))
        return reduce(DataFrame.union, failure_dfs)

    def check(self, *names: str) -> None:
        """Validate the tables' schemas, since a missing column would silently be read as nulls."""
        run_concurrently(self.spark, *(partial(self._check, name) for name in names))

    def _check(self, name: str) -> None:
        override = self._given.get(name)
        df = self.spark.read.parquet(self._path(name)) if override is None else override
        check_schema(name, df.schema, SCHEMAS[name])

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise KeyError(
                f"table {name} was not given, and there is no folder to read it from"
            )
        return f"{self._folder}/{name}.parquet"
