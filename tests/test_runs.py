"""Tests for persisted runs: their outputs and handling of reruns, interruptions and failures."""

import csv
import shutil
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from dockclock import Rules, Tables
from tests import scenario
from tests.support import list_data_files, create_input_table, write_input_tables

VALID_TENANTS = ["", "007", "Hask & Son's/North"]
FACTS_PARTITION_PATH = "facts/period_start=2024-01-01"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Build inputs for valid tenants with edge-case names, plus cyclic, idle, inactive and unknown ones."""
    records = scenario.build_records(*VALID_TENANTS, "Looping", "Retired", "Unknown")
    records["tenants"] = [
        dict(tenant=name, active=True) for name in [*VALID_TENANTS, "Looping", "Idle"]
    ]
    records["tenants"] += [
        dict(tenant="Retired", active=False),
        dict(tenant="007", active=True),
    ]
    cyclic_step = scenario.step(1, "Copy-File", r"x\a", r"x\a")
    records["step_log"].append(cyclic_step | {"tenant": "Looping"})
    return Tables(spark, write_input_tables(tmp_path_factory.mktemp("logs"), records))


def simulate_crash(*_, **__):
    raise RuntimeError("stopped")


@contextmanager
def stopping_in(monkeypatch, folder):
    """Crash the first write whose path contains ``folder``, leaving data files but no _SUCCESS marker."""
    original_parquet = DataFrameWriter.parquet

    def write_then_crash(writer, path):
        original_parquet(writer, path)
        if folder in path:
            Path(path, "_SUCCESS").unlink()
            simulate_crash()

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(DataFrameWriter, "parquet", write_then_crash)
        yield


def read_csv_rows(folder):
    texts = [file.read_text() for file in list_data_files(folder)]
    return [row for text in texts for row in csv.DictReader(text.splitlines())]


def test_excluded_words_rejects_bare_string():
    with pytest.raises(TypeError, match="excluded_words"):
        Rules(excluded_words="sunset")
