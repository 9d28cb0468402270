"""Tests that multi-month builds read shared inputs once and reuse stored results."""

from collections import Counter
from datetime import date

import pytest

from dockclock import Period
from dockclock.config import Settings
from dockclock.plans.fact_build import CATALOG_TABLES
from dockclock.queries.registry import QUERIES
from dockclock.sources.scratch import scratch_scope
from tests import scenario
from tests.support import row_counts, write_input_tables, write_input_table

WINTER_PERIOD = Period(date(2023, 12, 1), date(2024, 2, 29))
DECEMBER, _, FEBRUARY = WINTER_PERIOD.months()


@pytest.mark.parametrize(
    "name", ["backfill_facts", "monthly_trend", "report_stored_facts"]
)
def test_inventory_and_catalog_are_read_once_for_all_months(
    spark, tmp_path, writes, name
):
    result_df = QUERIES[name](
        spark, write_input_tables(tmp_path, scenario.build_records())
    )
    dfs = [result_df, *(written_df for written_df, _ in writes)]
    read_counts = Counter(
        file.rpartition("/")[2] for df in dfs for file in df.inputFiles()
    )
    assert [
        read_counts[f"{table}.parquet"] for table in ("file_inventory", *CATALOG_TABLES)
    ] == [1] * 4


def test_stored_months_are_reported_without_source_logs(spark, store, tmp_path):
    records = scenario.build_records()
    settings = Settings(output=store.folder)
    report = QUERIES["report_stored_facts"]
    expected = row_counts(
        report(spark, write_input_tables(tmp_path / "logs", records), settings)
    )
    write_input_table(tmp_path / "targets/ola.parquet", "ola", records["ola"])
    assert (
        expected
        and row_counts(report(spark, str(tmp_path / "targets"), settings)) == expected
    )
