"""Tests that fact counts match row-level facts exactly and stay compact under join fan-out."""

from collections import Counter
from datetime import timedelta

from dockclock import Rules, Tables
from dockclock.operators.counting import to_fact_counts
from dockclock.operators.quantiles import sum_counts_by
from dockclock.plans.fact_build import FactBuild
from tests import messy_logs
from tests.support import JANUARY, at, row_counts, write_input_tables


def test_counts_match_row_level_facts_per_path(spark, tmp_path):
    tables = Tables(
        spark,
        write_input_tables(tmp_path, messy_logs.generate_records(seed=3, n_rows=5000)),
    )
    build = FactBuild(
        tables, JANUARY, Rules(weekend_to_monday=True, include_last_day=True)
    )
    group_columns = [
        "tenant",
        "path",
        "frequency",
        "turnaround_hours",
        "has_input",
        "was_scanned",
    ]
    expected = row_counts(sum_counts_by(to_fact_counts(build.facts()), *group_columns))
    assert max(row[-1] for row in expected) > 100
    assert row_counts(sum_counts_by(build.timed_counts(), *group_columns)) == expected


def test_path_with_extreme_join_fan_out_aggregates_to_two_rows(spark, tmp_path):
    row_indices = range(1000)

    def make_scans(zone, path, start_time):
        timestamps = (at(start_time) + timedelta(seconds=6 * i) for i in row_indices)
        return [
            dict(zone_name=zone, path=path, created_at=timestamp)
            for timestamp in timestamps
        ]

    load_end = at("01-11 00:30")
    load = dict(file_name=r"x\out", load_start=load_end, load_end=load_end)
    job = dict(
        log_folder="x", loaded_file="out", function_name="Load", started_at=load_end
    )
    step = dict(
        in_folder="x", in_name="in", out_folder="x", out_name="out", started_at=load_end
    )
    records = {
        "file_inventory": [
            *make_scans("FTP", r"x\in", "01-10 00:00"),
            *make_scans("RAW", r"x\out", "01-10 05:00"),
            *make_scans("SPLIT", r"x\out", "01-10 09:00"),
        ],
        "load_log": [load | {"file_size": size} for size in row_indices],
        "job_log": [job for _ in row_indices],
        "step_log": [step | {"function_name": "Copy-File"}],
    }
    counts_df = FactBuild(
        Tables(spark, write_input_tables(tmp_path, records)), JANUARY
    ).timed_counts()
    expected = Counter([(24, 600 * 1000**4), (23, 400 * 1000**4)])
    assert row_counts(counts_df, "turnaround_hours", "n") == expected
