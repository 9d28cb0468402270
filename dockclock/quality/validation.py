"""Validate log rows and quarantine invalid ones before a run."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.functions.text import is_blank
from dockclock.session import run_concurrently
from dockclock.sources.store import Store
from dockclock.sources.tables import Tables

OK = "ok"


@dataclass(frozen=True)
class LogLayout:
    """Names of a log's path, timestamp, function and size columns."""

    location: tuple[str, ...]
    start: str
    function: str | None = None
    size: str | None = None
    end: str | None = None


LAYOUTS = {
    "file_inventory": LogLayout(("path",), "created_at", size="file_size"),
    "load_log": LogLayout(
        ("file_name",), "load_start", size="file_size", end="load_end"
    ),
    "step_log": LogLayout(
        ("in_folder", "in_name"), "started_at", "function_name", "in_size"
    ),
    "job_log": LogLayout(("log_folder", "loaded_file"), "started_at", "function_name"),
}


def with_verdict(log: DataFrame, layout: LogLayout, tenants: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each row's first failed check, or ``ok``."""
    registered = tenants.select("tenant", F.lit(True).alias("registered")).distinct()
    failure_reasons = [
        F.when(condition, name)
        for name, condition in _build_defect_checks(layout).items()
    ]
    return log.join(registered, "tenant", "left").select(
        *log.columns, F.coalesce(*failure_reasons, F.lit(OK)).alias("verdict")
    )


def _build_defect_checks(layout: LogLayout) -> dict[str, Column]:
    checks = {
        "unknown_tenant": F.isnull("registered"),
        "no_path": reduce(
            lambda acc, condition: acc | condition, map(is_blank, layout.location)
        ),
        "no_time": F.isnull(layout.start),
    }
    if layout.function:
        checks["no_function"] = F.isnull(layout.function)
    if layout.size:
        checks["negative_size"] = F.col(layout.size) < 0
    if layout.end:
        checks["ends_before_start"] = F.col(layout.end) < F.col(layout.start)
    return checks


def validate_logs(tables: Tables, store: Store) -> DataFrame:
    """Split the four logs into ``valid/`` and ``quarantine/`` and return the written row counts.

    ``valid/`` has the same layout as the input folder, so a run can read its logs from there.
    """
    tables.check("tenants", *LAYOUTS)
    jobs = (partial(_validate_log, tables, store, name) for name in LAYOUTS)
    return reduce(DataFrame.union, run_concurrently(tables.spark, *jobs))


def _validate_log(tables: Tables, store: Store, name: str) -> DataFrame:
    checked_log = with_verdict(tables[name], LAYOUTS[name], tables["tenants"])
    is_valid = F.col("verdict") == OK
    valid, quarantined = run_concurrently(
        tables.spark,
        lambda: store.write(
            f"valid/{name}.parquet", checked_log.filter(is_valid).drop("verdict")
        ),
        lambda: store.write(
            f"quarantine/{name}.parquet", checked_log.filter(~is_valid)
        ),
    )
    return (
        quarantined.select("tenant", "verdict")
        .union(valid.select("tenant", F.lit(OK)))
        .groupBy(F.lit(name).alias("log_name"), "tenant", "verdict")
        .agg(F.count("*").alias("n_rows"))
    )
