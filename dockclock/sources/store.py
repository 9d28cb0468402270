"""Read and write named result tables under a root folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockclock.session import run_concurrently
from dockclock.sources import filesystem
from dockclock.sources.scratch import new_scratch_path

# Spreadsheet-compatible CSV. Spark's defaults would treat backslashes in paths as escape
# characters and trim whitespace around values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Readers rely on the _SUCCESS marker to detect incomplete writes, but clusters may disable it.
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Store:
    """Result tables under one root folder. Each write affects only its own table's subfolder."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Store:
        """Return a store rooted at ``folder``, defaulting to a new shared scratch path."""
        return cls(spark, folder or new_scratch_path(spark, "results"))

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name a table inside the store")
        return f"{self.folder}/{name}"

    def section(self, name: str) -> Store:
        """Return a store rooted at the named subfolder."""
        return Store(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the table's path exists."""
        return filesystem.exists(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Pass ``schema`` if the table may have no data files."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        df.write.mode("overwrite").option(SUCCESS_MARKER_SETTING, True).parquet(
            self.path(name)
        )
        return self.read(name, df.schema)

    def write_all(
        self, tables: Mapping[str, DataFrame], also_csv: bool = False
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently, optionally exporting copies under ``csv/``."""

        def write_table(name: str) -> DataFrame:
            if also_csv:
                self.write_csv(f"csv/{name}", tables[name])
            return self.write(name, tables[name])

        stored_dfs = run_concurrently(
            self.spark, *(partial(write_table, name) for name in tables)
        )
        return dict(zip(tables, stored_dfs, strict=True))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        df.write.mode("append").parquet(self.path(name))

    def read_by_tenant(self, name: str, schema: StructType) -> DataFrame:
        """Read a table written by ``write_by_tenant``."""
        # Spark writes empty partition values as null. Tenant is never null, so map it back to "".
        tenant = F.coalesce("tenant", F.lit(""))
        return (
            self.read(name, schema).withColumn("tenant", tenant).select(*schema.names)
        )

    def write_by_tenant(
        self,
        name: str,
        df: DataFrame,
        *balanced_dfs: DataFrame,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table partitioned by tenant and read it back.

        ``balanced_dfs`` hold extra rows that are already evenly distributed and need no shuffle.
        """
        rebalanced_df = _rebalance_by_tenant(df).sortWithinPartitions("tenant", *order)
        (
            reduce(DataFrame.union, balanced_dfs, rebalanced_df)
            .write.mode("overwrite")
            .options(
                **{"partitionOverwriteMode": "static", SUCCESS_MARKER_SETTING: True}
            )
            .partitionBy("tenant")
            .parquet(self.path(name))
        )
        return self.read_by_tenant(name, df.schema)

    def write_csv(self, name: str, df: DataFrame, by_tenant: bool = False) -> None:
        """Overwrite a table as human-readable CSV with a header."""
        writer = (
            _rebalance_by_tenant(df).write.partitionBy("tenant")
            if by_tenant
            else df.write
        )
        writer.options(partitionOverwriteMode="static", **CSV_OPTIONS)
        writer.mode("overwrite").csv(self.path(name))


def _rebalance_by_tenant(df: DataFrame) -> DataFrame:
    """Rebalance for even file sizes: large tenants span many tasks, small ones get one file."""
    return df.hint("rebalance", "tenant")
