"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from dockclock import Tables
from dockclock.operators.tenants import filter_tenants
from dockclock.queries.registry import QUERIES
from dockclock.sources.scratch import stage
from tests import scenario
from tests.support import list_data_files, create_dataframe, create_input_table

SLOW_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"


@pytest.fixture
def plan_of(spark, samples, capsys, writes):
    """Return a function that captures the plans of a query's result and every table it writes."""

    def explain(name):
        QUERIES[name](spark, str(samples / "sf0.001")).explain("formatted")
        for written_df, _ in writes:
            written_df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "time_column", "unused_column"),
    [
        ("prepare_inventory", "created_at", "recorded_at"),
        ("zone_twins", "created_at", "folder"),
        ("missed_deliveries", "started_at", "loaded_file"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    plan_of, name, time_column, unused_column
):
    plan = plan_of(name)
    assert re.search(rf"PushedFilters: .*LessThan(OrEqual)?\({time_column},", plan)
    assert not re.search(f"ReadSchema: .*{unused_column}", plan)


@pytest.mark.parametrize(
    "name",
    [
        "ola_summary",
        "rank_facts",
        "trace_lineage",
        "downstream_impact",
        "wait_and_run_times",
        "step_handoffs",
        "peak_load_concurrency",
        "daily_backlog",
        "zone_dwell",
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search(SLOW_OPERATOR_PATTERN, plan_of(name))


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("slowest_files"))


def test_tenant_filter_prunes_partitions(spark, store):
    jobs_df = create_input_table(
        spark, "job_log", [scenario.JOB | {"tenant": name} for name in "ABC"]
    )
    store.write_by_tenant("job_log.parquet", jobs_df)
    # Corrupt the excluded tenant's partition so the read fails unless it is pruned.
    for file in list_data_files(store.path("job_log.parquet/tenant=B")):
        file.write_text("not Parquet")
    tenants_df = stage(create_dataframe(spark, "tenant string", zip("AC")))
    assert (
        filter_tenants(Tables(spark, store.folder)["job_log"], tenants_df)
        .toArrow()
        .num_rows
        == 2
    )
