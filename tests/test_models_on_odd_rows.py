"""Tests that each model scores exactly the expected rows despite nulls, duplicates and dirty strings."""

import math

import pytest

from dockclock import Settings, Tables
from dockclock.models.scoring import score
from dockclock.queries import models
from dockclock.queries.definitions import build_standalone_sql
from tests import messy_logs
from tests.support import row_counts, run_duckdb_sql, write_input_tables


@pytest.fixture(scope="module")
def logs(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("messy"), messy_logs.generate_records(seed=4)
    )


@pytest.fixture
def run(spark, logs, store):
    return lambda query: query(spark, logs, Settings(output=store.folder))


@pytest.fixture
def expected(logs):
    return lambda sql: row_counts(run_duckdb_sql(logs, build_standalone_sql(sql)))


def values(df, column):
    return [value for (value,) in row_counts(df, column)]


def test_load_seconds(spark, run, expected, logs, store):
    scored_df = run(models.predict_load_seconds)
    assert row_counts(scored_df.drop("predicted_seconds")) == expected("""
        SELECT tenant, file_name, map_name, file_size, load_start, epoch(load_end - load_start)
        FROM (SELECT DISTINCT * FROM load_log)
        WHERE file_size > 0 AND records_written > 0
            AND load_end > load_start AND load_start >= '2024-02-01'
    """)
    all_attempts_df = score("load_seconds", Tables(spark, logs)["load_log"], store)
    assert all(
        0 < seconds < math.inf
        for seconds in values(all_attempts_df, "predicted_seconds")
    )


def test_schedules(spark, run, expected, logs, store):
    scored_df = run(models.infer_schedule)
    assert row_counts(scored_df, "tenant", "dataset_id", "n_run_days") == expected("""
        SELECT tenant, dataset_id, count(DISTINCT started_at::DATE)
        FROM job_log
        WHERE dataset_id IS NOT NULL AND started_at IS NOT NULL
        GROUP BY 1, 2
    """)
    assert all(0 <= confidence <= 1 for confidence in values(scored_df, "confidence"))
    rescored_df = score("schedules", Tables(spark, logs)["job_log"], store)
    assert row_counts(rescored_df) == row_counts(
        scored_df.drop("known_schedule", "held_out")
    )


def test_arrival_profiles(run, expected):
    clustered_df = run(models.cluster_arrival_profiles)
    assert row_counts(clustered_df.drop("cluster_no", "distance")) == expected("""
        SELECT tenant, folder, sum(n)::BIGINT, first(hour ORDER BY n DESC, hour)
        FROM (
            SELECT tenant, folder, hour(created_at) AS hour, count(*) AS n
            FROM scans
            WHERE zone_name = 'raw' AND folder IS NOT NULL AND created_at IS NOT NULL
            GROUP BY 1, 2, 3
        )
        GROUP BY 1, 2
    """)
    assert set(values(clustered_df, "cluster_no")) == {0, 1, 2, 3}


def test_arrival_forecast(run, expected):
    forecast_df = run(models.forecast_daily_arrivals)
    assert row_counts(
        forecast_df.filter("actual_rows > 0").drop("forecast_rows")
    ) == expected(
        """
        SELECT tenant, created_at::DATE, count(*)
        FROM scans
        WHERE zone_name = 'raw' AND created_at::DATE BETWEEN '2024-02-01' AND '2024-02-14'
        GROUP BY 1, 2
    """
    )
    assert all(
        0 <= n_rows < math.inf for n_rows in values(forecast_df, "forecast_rows")
    )
