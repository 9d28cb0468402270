"""Tests for approximate dashboard metrics against exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from dockclock import Period
from dockclock.flow import volumes
from dockclock.queries import flow
from dockclock.queries.definitions import build_standalone_sql
from tests import messy_logs
from tests.support import row_counts, run_duckdb_sql, write_input_tables


@pytest.fixture(scope="module", params=["sample tables", "messy tables"])
def data_dir(request, data_dir, tmp_path_factory):
    if request.param == "sample tables":
        return data_dir
    return write_input_tables(
        tmp_path_factory.mktemp("messy"), messy_logs.generate_records(seed=5)
    )


def test_percentiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    exact_durations = run_duckdb_sql(
        data_dir,
        """
        SELECT tenant,
            list_sort(list(date_diff('microsecond', load_start, load_end) / 1e6)) AS times
        FROM load_log WHERE load_end >= load_start GROUP BY ROLLUP (tenant)
        """,
    )
    durations_by_tenant = {
        row["tenant"]: row["times"] for row in exact_durations.to_pylist()
    }
    actual = flow.approx_load_percentiles(spark, data_dir).collect()
    assert {row.tenant: row.n_attempts for row in actual} == {
        t: len(v) for t, v in durations_by_tenant.items()
    }
    for row in actual:
        durations = durations_by_tenant[row.tenant]
        for name, quantile in volumes.PERCENTILES.items():
            ranks = range(
                bisect_left(durations, row[name]) + 1,
                bisect_right(durations, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(durations)) for rank in ranks)
                <= 0.002 * len(durations) + 1
            )


def test_distinct_file_counts_are_exact_within_sketch_capacity(spark, data_dir):
    exact_counts_sql = build_standalone_sql("""
        SELECT
            d.tenant, today,
            count(*) FILTER (load_start::DATE = today),
            count(DISTINCT path) FILTER (load_start::DATE = today),
            count(DISTINCT path)
        FROM (SELECT DISTINCT tenant, load_start::DATE AS today FROM attempts) d
        JOIN attempts a ON a.tenant = d.tenant AND load_start::DATE BETWEEN today - 29 AND today
        GROUP BY 1, 2
    """)
    assert row_counts(flow.approx_distinct_files(spark, data_dir)) == row_counts(
        run_duckdb_sql(data_dir, exact_counts_sql)
    )


def test_sketches_have_bounded_size_and_error_and_ignore_duplicates(spark):
    attempts_df = spark.range(400_000).selectExpr(
        "'A' AS tenant",
        "string(id % 300000) AS file_name",
        "string(NULL) AS source_file_name",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id div 200000)) AS load_start",
    )
    period = Period(date(2024, 1, 1), date(2024, 1, 2))
    sketches_df = volumes.daily_file_sketches(attempts_df)
    estimate = volumes.estimate_distinct_files(sketches_df, period).first().n_files
    assert estimate == pytest.approx(300_000, rel=0.03)
    assert sketches_df.agg(F.max(F.length("paths"))).first()[0] < 300_000

    sketches_with_duplicates_df = volumes.daily_file_sketches(
        attempts_df.union(attempts_df).repartition(5)
    )
    count_trailing = volumes.trailing_distinct_files
    assert row_counts(
        count_trailing(sketches_with_duplicates_df).drop("n_attempts")
    ) == row_counts(count_trailing(sketches_df).drop("n_attempts"))
