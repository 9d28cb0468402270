"""Intermediate tables in the cluster's shared checkpoint folder.

Staging a DataFrame as Parquet truncates its query plan. A staged table survives executor loss,
supports column pruning and gives the optimizer accurate size statistics, so Spark broadcasts a join
side only when it is known to be small.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dockclock.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folder_lock = threading.Lock()
_active_scope: ContextVar[ExitStack | None] = ContextVar("open_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockclock-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet in a new scratch folder and read it back.

    The table is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there
    is none. Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "stage")
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)
    hadoop_fs, hadoop_path = filesystem.resolve_hadoop_path(spark, folder)
    if (scope := _active_scope.get()) is None:
        hadoop_fs.deleteOnExit(hadoop_path)
    else:
        scope.callback(hadoop_fs.delete, hadoop_path, True)
    return spark.read.schema(df.schema).parquet(folder)


def stage_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage a DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return stage(df.observe(observation, *metric_exprs)), observation.get


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all tables staged within the block on exit."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield
