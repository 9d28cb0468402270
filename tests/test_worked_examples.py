"""Boundary-value tests for queries, using small synthetic inputs and hand-computed results."""

import csv
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256

import pytest

from dockclock import Settings
from dockclock.queries.registry import QUERIES
from tests import scenario
from tests.scenario import load, make_scan, step
from tests.support import TENANT, at, row_counts, list_data_files, write_input_tables


@pytest.fixture
def run(spark, store, tmp_path):
    """Return a query runner that defaults to one active tenant and drops the tenant column."""

    def run_query(name, *columns, **tables):
        input_dir = write_input_tables(
            tmp_path / name, {"tenants": [dict(active=True)]} | tables
        )
        result_df = QUERIES[name](spark, input_dir, Settings(output=store.folder))
        return row_counts(result_df.drop("tenant"), *columns)

    return run_query


def rows(*expected):
    return Counter(expected)


def make_turnaround_tables(**hours):
    """Build input tables where each named file has the given turnaround hours and no frequency."""
    load_end = at("01-30 00:00")
    scans = [
        dict(zone_name="RAW", path=name, created_at=load_end - timedelta(hours=n))
        for name, n in hours.items()
    ]
    return {
        "file_inventory": scans,
        "load_log": [load(name, 1, "m", "01-30") for name in hours],
    }


def make_load_attempt(name, start, end, **extra_fields):
    return dict(file_name=name, load_start=at(start), load_end=at(end), **extra_fields)


def make_job_record(dataset_id, day):
    return dict(dataset_id=dataset_id, started_at=at(day))


def test_rank_facts(run):
    assert run(
        "rank_facts",
        **make_turnaround_tables(b=143, a=143, late=144, early=-20, zero=0),
    ) == rows(
        (None, 1, "early", -20, 5, True, 4, 0, 2, 3, 3),
        (None, 2, "a", 143, 5, True, 4, 0, 2, 3, 3),
        (None, 3, "b", 143, 5, True, 4, 0, 2, 3, 3),
        (None, 4, "late", 144, 5, False, 4, 0, 2, 3, 0),
    )
    positions = run(
        "rank_facts",
        "parity",
        "median_first",
        "median_second",
        **make_turnaround_tables(a=1, b=2, c=3),
    )
    assert positions == {(1, 2, 0): 3}


def test_raw_summary(run):
    # Turnaround is 1, 12, 47 and 48 hours for daily files; 5 and 144 for files with no frequency.
    expected = [
        ("Daily", "1.1250", "1.2083", 1),
        ("Weekly", "6.3333", "5.0000", 2),
        ("Monthly", "1.2500", "1.2500", 4),
        ("", "0.4167", "0.4167", 4),
        (None, "3.0833", "3.0833", 4),
    ]
    assert run("raw_summary", **scenario.build_records()) == Counter(
        (frequency, Decimal(mean), Decimal(median), order)
        for frequency, mean, median, order in expected
    )


def test_target_what_if(run):
    tables = make_turnaround_tables(
        late=48, border=47, zero=0, **{f"quick{n}": 23 for n in range(18)}
    )
    assert run("target_what_if", **tables) == rows(
        ("adhoc", 0, 20, 18, 90.0, False),
        ("adhoc", 1, 20, 19, 95.0, True),
        *(("adhoc", days, 20, 20, 100.0, False) for days in range(2, 15)),
    )


def test_slowest_files(run):
    tables = make_turnaround_tables(z=9, zero=0, **dict.fromkeys("jihgfedcba", 5))
    tables["file_inventory"] += make_turnaround_tables(z=7)["file_inventory"]
    assert run("slowest_files", **tables) == rows(
        ("adhoc", 1, "z", 9),
        *(("adhoc", rank, name, 5) for rank, name in enumerate("abcdefghi", 2)),
    )


def test_ola_misses_returns_rows_and_writes_csv(run, store):
    assert run(
        "ola_misses", "path", "hours_over", **make_turnaround_tables(a=143, b=144)
    ) == rows(("b", 1))
    (file,) = list_data_files(store.path(f"ola_misses/tenant={TENANT}"))
    (row,) = csv.DictReader(file.read_text().splitlines())
    assert (row["frequency"], row["path"], row["turnaround_hours"]) == (
        "Adhoc",
        "b",
        "144",
    )


def test_weekend_impact(run):
    times = [
        ("01-05 22:30", "01-08 01:10"),
        ("01-06 00:00", "01-07 23:00"),
        ("01-07", "01-15"),
    ]
    times.append(("01-09 12:00", "01-09 12:59"))
    scans = [make_scan("RAW", landed_at, 1, landed_at) for landed_at, _ in times]
    loads = [load(landed_at, 1, "m", load_end) for landed_at, load_end in times]
    assert run("weekend_impact", file_inventory=scans, load_log=loads) == rows(
        (5, 1, 51, 51, 3), (6, 1, 47, -1, 0), (7, 1, 192, 168, 120)
    )


def test_audit_sample(run):
    names = sorted(
        (f"f{n}" for n in range(25)), key=lambda name: sha256(name.encode()).digest()
    )
    tables = make_turnaround_tables(**dict.fromkeys(names, 1))
    tables["load_log"].append(load("unscanned", 1, "m", "01-10"))
    assert run("audit_sample", **tables) == rows(
        ("none", "unscanned", 1, 1, 1.0),
        *(("raw", name, rank, 25, 1.25) for rank, name in enumerate(names[:20], 1)),
    )


def test_fact_fanout(run):
    tables = make_turnaround_tables(twice=5, once=1)
    tables["file_inventory"] += make_turnaround_tables(twice=-2)["file_inventory"]
    tables["load_log"] += [
        load("once", 2, "m", "01-30"),
        load(r"x\merged", 1, "m", "01-30"),
    ]
    merge_steps = [
        step(1, "Merge-File", source, r"x\merged") for source in (r"x\a", r"x\b")
    ]
    assert run("fact_fanout", step_log=merge_steps, **tables) == rows(
        ("twice", 1, 2, -2, 5, 0, 0), (r"x\merged", 1, 2, None, None, 2, 0)
    )


def test_frequency_sources(run):
    tables = scenario.build_records()
    tables["job_log"].append(
        scenario.JOB | dict(log_folder=r"Y:\raw", loaded_file="sales1.csv")
    )
    assert run("frequency_sources", **tables) == rows(
        ("step", 2, 0), ("job", 3, 1), ("pattern", 6, 0), ("none", 2, 0)
    )


def test_landing_reliability(run):
    tables = make_turnaround_tables(a=1, b=0, c=-1, d=-1)
    tables["load_log"].append(load("unscanned", 1, "m", "01-10"))
    assert run("landing_reliability", **tables) == rows(
        ("raw", 4, 0, 1, 2), ("none", 1, 1, 0, 0)
    )


def test_unknown_frequency_maps(run):
    tables = scenario.build_records()
    tables["load_log"] += [
        load(name, size, None, "01-10") for size, name in enumerate("bba")
    ]
    assert run("unknown_frequency_maps", **tables) == rows(
        (r"c:\maps\stock.map.xml", "active", 1, 1, r"\\share\split\stock3.csv"),
        ("old.dtsx", "inactive", 1, 1, r"\\share\raw\old1.csv"),
        ("misc.dtsx", "active", 1, 1, r"\\share\raw\misc1.csv"),
        (None, "unknown", 3, 2, "a"),
    )


def test_catalog_audit(run):
    schedules = [
        (2, "Daily"),
        (3, "Daily"),
        (4, " "),
        (4, None),
        (5, "Daily"),
        (5, "Weekly"),
    ]
    schedules += [(6, "Daily"), (6, "DAILY "), (6, "")]
    assert run(
        "catalog_audit",
        datasets=[dict(dataset_id=n, schedule=schedule) for n, schedule in schedules],
        dataset_details=[dict(dataset_id=n, detail_id=n) for n in (3, 4, 5, 6)],
        maps=[dict(detail_id=n, active=n > 3) for n in (3, 4, 5, 6)],
        step_log=[dict(dataset_id=1)],
        job_log=[dict(dataset_id=1), dict(dataset_id=1), dict()],
    ) == rows(
        (1, "not_in_catalog", 3),
        (2, "no_detail", 0),
        (3, "no_active_map", 0),
        (4, "no_schedule", 0),
        (5, "conflicting_schedules", 0),
    )


def test_tenant_readiness(run):
    routines = [("Build_Turnaround ", "procedure"), ("build_turnaround", "PROCEDURE ")]
    routines += [
        ("build_turnaround", "FUNCTION"),
        ("build_turnaround2", "PROCEDURE"),
        (None, None),
    ]
    tenants = [
        dict(active=True, server_name="s"),
        dict(tenant="acme", active=True),
        dict(),
    ]
    routine_records = [
        dict(routine_name=name, routine_type=kind) for name, kind in routines
    ]
    actual = run("tenant_readiness", tenants=tenants, tenant_routines=routine_records)
    assert actual == rows(("s", None, 2), (None, None, 0))


def test_functions_missing_output_returns_counts_and_writes_steps(run, store):
    log_entries = [
        ("Copy ", "a", None),
        ("COPY", "", None),
        ("Copy", "a", ""),
        ("Copy", None, None),
    ]
    log_entries += [("inventory-ftp ", "a", None), (None, "a", None)]
    steps = [
        dict(function_name=f, in_name=source, out_name=target)
        for f, source, target in log_entries
    ]
    assert run("functions_missing_output", step_log=steps) == rows(("copy", 2))
    missing_output_df = store.read("steps_missing_output")
    assert row_counts(
        missing_output_df, "function_name", "in_name", "out_name"
    ) == rows(*log_entries[:2])


@pytest.mark.parametrize("name", ["deepest_chain", "trace_lineage"])
def test_lineage_queries_record_failed_tenants(run, store, name):
    steps = [
        step(1, "Copy", r"x\a", r"x\b"),
        step(1, "Copy", r"x\a", r"x\a") | {"tenant": "Loop"},
    ]
    assert run(name, "out_path", "depth", step_log=steps) == rows((r"x\b", 1))
    ((tenant, error),) = store.read("failed_tenants").collect()
    assert tenant == "Loop" and "loop" in error


def test_untracked_loads(run):
    names = (
        r"Y:\in\b.csv",
        r"y:\IN\B.CSV",
        r"Y:\in\a.csv",
        r"Y:\in\c.csv",
        r"Y:\in\a.txt",
        "bare",
    )
    scans = [dict(path=r"\\share\in\A.csv "), dict(path=r"Y:\in\a.txt")]
    loads = [dict(file_name=name) for name in names]
    assert run("untracked_loads", load_log=loads, file_inventory=scans) == rows(
        (r"\\share\in", "csv", 3, 2, r"\\share\in\b.csv"), ("", "", 1, 1, "bare")
    )


def test_untraced_fixed_files(run):
    loads = [
        load(rf"x\{name}_fixed.txt", n, "m", f"01-2{n}")
        for n, name in enumerate("aabc")
    ]
    assert run(
        "untraced_fixed_files",
        load_log=[*loads, load(r"x\plain", 1, "m", "01-20")],
        step_log=[step(1, "Copy", r"x\z", r"x\b")],
        file_inventory=[
            make_scan("FTP", r"x\a", 1, "01-03"),
            make_scan("RAW", r"x\a", 1, "01-04"),
        ],
    ) == rows(
        (r"x\a_fixed.txt", r"x\a", at("01-03"), at("01-20")),
        (r"x\c_fixed.txt", r"x\c", None, at("01-23")),
    )


def test_summarize_path_variants(run):
    paths = r"Y:\a", r"\\SHARE\a", r"y:\b", r"y:\b", "c", "c ", r" y:\d", None
    jobs = [dict(log_folder="Y:", loaded_file="a"), dict(loaded_file="a")]
    assert run(
        "path_spellings", file_inventory=[dict(path=p) for p in paths], job_log=jobs
    ) == rows(("file_inventory", 3, 1, 3, 4, 2), ("job_log", 1, 0, 0, 1, 0))


def test_redelivered_files(run):
    deliveries = [
        ("RAW", 5, "01-01"),
        ("RAW", 9, "01-01"),
        ("raw ", 7, "01-02"),
        ("RAW", None, "01-03"),
    ]
    scans = [
        make_scan(zone, "a", size, day)
        for zone, size, day in [*deliveries, ("FTP", 1, "01-04")]
    ]
    assert run("redelivered_files", file_inventory=scans) == rows(
        ("a", at("01-02"), 2, at("01-01"), 7, -2),
        ("a", at("01-03"), 3, at("01-02"), None, None),
    )


def test_size_outliers(run):
    sizes = {
        "ten": [9, 10, 90, 90, 90, 110, 110, 110, 1000, 1001],
        "nine": [-1, 0, *[100] * 8],
    }
    scans = [
        dict(
            zone_name="RAW", folder=folder, file_ext="csv", path=str(n), file_size=size
        )
        for folder in sizes
        for n, size in enumerate(sizes[folder])
    ]
    assert run("size_outliers", file_inventory=scans) == rows(
        ("ten", "csv", "0", 9, 100.0, "small"),
        ("ten", "csv", "9", 1001, 100.0, "large"),
    )


def test_missed_deliveries(run):
    schedules = enumerate(
        ["Daily", "weekly ", "BiWeekly", "Monthly", "Monthly", "Quarterly"]
    )
    job_dates = {0: ["02-11", "02-17 23:00", "02-24"], 1: ["02-05", "02-17", "03-01"]}
    job_dates |= {2: ["01-22", "02-11"], 3: ["01-25"]}
    assert run(
        "missed_deliveries",
        datasets=[dict(dataset_id=n, schedule=schedule) for n, schedule in schedules],
        job_log=[
            make_job_record(dataset_id, day)
            for dataset_id in job_dates
            for day in job_dates[dataset_id]
        ],
    ) == rows(
        (0, date(2024, 2, 17), "daily", date(2024, 2, 24), 7),
        (1, date(2024, 2, 17), "weekly", None, 13),
        (2, date(2024, 1, 22), "biweekly", date(2024, 2, 11), 20),
        (4, None, "monthly", None, None),
    )


ARRIVAL_TIMES = {
    "a": "01-26 00:59",
    "b": "01-26 01:00",
    "c": "01-30",
    "d": "01-31",
    "e": "02-01",
}
BACKLOG_TABLES = {
    "file_inventory": [
        make_scan("RAW", rf"x\{name}", 1, time) for name, time in ARRIVAL_TIMES.items()
    ],
    "load_log": [
        load("B_fixed.txt", 1, "m", "02-01 00:00"),
        load("c", 1, "m", "01-31 23:59"),
    ],
    "step_log": [
        step(1, "Inventory-FTP", r"x\a", None),
        step(1, "Copy", r"y\d", None, "01-09"),
    ],
}


def test_unloaded_backlog(run):
    assert run("unloaded_backlog", **BACKLOG_TABLES) == rows(
        (r"x\a", at("01-26 00:59"), 144, True, None),
        (r"x\b", at("01-26 01:00"), 143, False, at("02-01")),
    )


def test_daily_backlog(run):
    counts_by_day = {
        day: counts for day, *counts in run("daily_backlog", **BACKLOG_TABLES)
    }
    assert (min(counts_by_day), max(counts_by_day), len(counts_by_day)) == (
        date(2023, 12, 1),
        date(2024, 2, 29),
        91,
    )
    expected = {
        "01-25": [0, 0, 0],
        "01-26": [2, 0, 2],
        "01-30": [1, 0, 3],
        "01-31": [1, 2, 2],
    }
    expected |= {"02-01": [1, 1, 2], "02-29": [0, 0, 2]}
    assert {day: counts_by_day[at(day).date()] for day in expected} == expected


def test_load_retries(run):
    attempts = [
        *[make_load_attempt("a", "01-02 10:00", None)] * 2,
        make_load_attempt("a", "01-02 10:00", "01-02 10:01"),
        make_load_attempt("a", "01-02 10:02", "01-02 10:03", records_written=0),
        make_load_attempt("A", "01-02 10:04", "01-02 10:05:00.5"),
        make_load_attempt("b", "01-03", None),
        make_load_attempt("sound", "01-03", "01-04", records_written=1),
    ]
    assert run("load_retries", load_log=attempts) == rows(
        ("a", 4, 2, at("01-02 10:00"), at("01-02 10:05:00.5"), 300.5),
        ("b", 1, 1, at("01-03"), None, None),
    )


def test_wait_and_run_times(run):
    times = [("09:59", None), ("10:59:59.5", "01-02 10:59"), ("11:00", "01-02 11:02")]
    assert run(
        "wait_and_run_times",
        "arrived_at",
        "wait_seconds",
        "run_seconds",
        load_log=[
            make_load_attempt("a", f"01-02 {start}", end) for start, end in times
        ],
        file_inventory=[
            make_scan("FTP", "a", 1, "01-02 10:00"),
            make_scan("RAW", "A", 1, "01-02 11:00"),
        ],
    ) == rows(
        (None, None, None),
        (at("01-02 10:00"), 3599.5, -59.5),
        (at("01-02 11:00"), 0, 120),
    )


def test_peak_load_concurrency(run):
    attempts = [
        *[make_load_attempt("a", "01-02 10:00", "01-02 11:00")] * 2,
        make_load_attempt("b", "01-02 11:00", "01-02 12:00"),
        make_load_attempt("c", "01-02 23:00", "01-04 00:00"),
        make_load_attempt("d", "01-03 06:00", "01-03 07:00"),
        make_load_attempt("no time at all", "01-09", "01-09"),
    ]
    assert run("peak_load_concurrency", load_log=attempts) == rows(
        (date(2024, 1, 2), 1, at("01-02 10:00"), 10_800),
        (date(2024, 1, 3), 2, at("01-03 06:00"), 86_400),
    )


def test_month_end_loads(run):
    arrival_times = {
        "a": at("01-01"),
        "b": datetime(2023, 12, 27),
        "c": datetime(2023, 12, 26, 23, 59),
    }
    load_starts = [
        ("a", "01-31 00:00"),
        ("a", "02-02"),
        ("b", "01-31 00:01"),
        ("c", "01-01"),
    ]
    assert run(
        "month_end_loads",
        file_inventory=[
            dict(path=name, created_at=time) for name, time in arrival_times.items()
        ],
        load_log=[
            make_load_attempt(name, time, None)
            for name, time in [*load_starts, ("d", "02-29 08:00")]
        ],
    ) == rows((date(2024, 1, 1), 3, 2, 1, 1), (date(2024, 2, 1), 1, 0, 0, 1))


def test_zone_dwell_times(run):
    raw_arrivals = {"a": "09:59", "b": "10:00", "c": "10:01", "d": "10:04"}
    scans = [make_scan("FTP", name, 1, "01-02 10:00") for name in raw_arrivals]
    scans += [
        make_scan("RAW", name, 1, f"01-02 {time}")
        for name, time in raw_arrivals.items()
    ]
    scans += [make_scan("RAW", "a", 1, "01-09"), make_scan("SPLIT", "b", 2, "01-09")]
    assert run(
        "zone_dwell", file_inventory=[*scans, make_scan("SPLIT", "D", 1, "01-02 10:05")]
    ) == rows(("ftp_to_raw", 4, 60, 0, 240), ("raw_to_split", 1, 60, 60, 60))


def test_step_handoff_delays(run):
    writes = [
        ("Old", "09:00"),
        ("Unzip", "10:00"),
        ("Copy", "10:00"),
        ("Tied", "10:03"),
    ]
    read_times = ["08:00", "10:01", "10:01", "10:03"]
    steps = [
        step(1, function, r"x\a", r"x\b", f"01-02 {time}") for function, time in writes
    ]
    steps += [step(1, "Split", r"X\B", None, f"01-02 {time}") for time in read_times]
    assert run("step_handoffs", step_log=steps) == rows(("copy", "split", 2, 120, 180))


def test_find_heavy_hitter_folders(run):
    folders = (
        [r"Y:\Busy"] * 6
        + [r"\\share\busy "] * 4
        + ["quiet"] * 4
        + [*map(str, range(986))]
    )
    ((folder, n_rows, estimate),) = run(
        "heavy_folders",
        file_inventory=[dict(folder=folder) for folder in [*folders, None]],
    )
    assert (folder, n_rows) == (r"\\share\busy", 1000) and 5 <= estimate <= 15
