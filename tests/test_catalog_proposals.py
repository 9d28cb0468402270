"""Tests for the content of catalog change proposals and the effect of applying them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockclock import Tables
from dockclock.keys import DATASET_KEY
from dockclock.models.catalog_patterns import learn_pattern, suggest_catalog_patterns
from dockclock.operators.catalog import build_catalog_index, match_catalog
from dockclock.operators.counting import with_unit_count
from dockclock.plans.fact_build import FactBuild
from dockclock.queries import models
from dockclock.queries.definitions import build_standalone_sql
from dockclock.sources.scratch import stage
from tests.brute_force import wildcard_match
from tests.support import (
    JANUARY,
    at,
    row_counts,
    evaluate_expression,
    create_dataframe,
    run_duckdb_sql,
    create_input_table,
)


def unmatched_facts(facts_df):
    """Add unit counts and mark the facts as having no schedule from any step, job or pattern."""
    null_dataset_columns = {
        f"{name}_dataset": F.lit(None).cast("long")
        for name in ("step", "job", "pattern")
    }
    return with_unit_count(facts_df).withColumns(
        null_dataset_columns | {"frequency_source": F.lit(None).cast("string")}
    )


@pytest.fixture(scope="module")
def proposals(spark, data_dir):
    return stage(models.suggest_catalog_patterns(spark, data_dir))


def test_learn_pattern_preserves_text_around_digits(spark):
    stems = ["0110_sales", "0110_stock", "q3_7b2", "gl240110", "5*"]
    patterns = evaluate_expression(
        spark, "stem string", zip(stems), learn_pattern("stem")
    )
    assert [pattern.replace("[0-9]", "#") for pattern in patterns] == [
        "####[_]sales",
        "####[_]stock",
        "q3[_]#b2",
        "gl######",
        "#[*]",
    ]


def test_each_proposal_specifies_required_action(spark):
    weekly_loads = [
        (f"x\\sales10_{day}.csv", "m.dtsx", at(f"01-{day}")) for day in (10, 17, 24)
    ]
    other_loads = [
        (r"x\1%.txt", None, at("01-02")),
        (r"x\notes[1].txt", "new.dtsx", None),
    ]
    other_loads += [(r"x\day 1.csv", "m", None), (r"x\day 2.csv", "m", None)]
    schema_ddl = "path string, map_name string, load_end timestamp_ntz"
    facts_df = unmatched_facts(
        create_dataframe(spark, schema_ddl, weekly_loads + other_loads)
    ).withColumns(
        {
            "tenant": F.lit("Acme"),
            "frequency": F.lit(None).cast("string"),
            "pattern_dataset": F.when(F.col("path").contains("day 2"), 9),
        }
    )
    proposals_df = suggest_catalog_patterns(
        facts_df, create_input_table(spark, "maps", [dict(map_name=r"C:\M.tf.xml")])
    )
    assert set(
        row_counts(
            proposals_df, "action", "file_pattern", "dataset_id", "schedule", "n_files"
        )
    ) == {
        ("add_pattern", "sales10[_][0-9][0-9]", None, "Weekly", 3),
        ("fix_logged_map", "[0-9][%]", None, "Adhoc", 1),
        ("add_map", "notes[[][0-9]]", None, "Adhoc", 1),
        ("review_overlap", "day [0-9]", None, "Adhoc", 1),
        ("fill_schedule", None, 9, "Adhoc", 1),
    }


def test_proposals_recover_frequency_of_holdout_files(spark, data_dir):
    labeled_files_sql = build_standalone_sql("""
        SELECT tenant, path, map_name, min(load_end) AS load_end, min(frequency) AS truth
        FROM build_facts
        WHERE frequency <> ''
        GROUP BY 1, 2, 3
    """)
    is_holdout = F.pmod(F.xxhash64("path"), F.lit(5)) == 0
    facts_df = unmatched_facts(
        spark.createDataFrame(run_duckdb_sql(data_dir, labeled_files_sql))
    )
    proposals_df = suggest_catalog_patterns(
        facts_df.withColumn("frequency", F.when(~is_holdout, F.col("truth"))),
        create_input_table(spark, "maps", []),
    )
    matched_df = match_catalog(
        facts_df.filter(is_holdout), build_catalog_index(proposals_df, ["schedule"])
    )
    correctness_counts = row_counts(
        matched_df, F.lower("entry.schedule") == F.lower("truth")
    )
    assert correctness_counts.total() >= 0.8 * facts_df.filter(is_holdout).count()
    assert correctness_counts[(True,)] >= 0.8 * correctness_counts.total()


def test_few_proposals_cover_all_facts_missing_frequency(proposals, data_dir):
    missing_frequency_sql = build_standalone_sql(
        "SELECT tenant, path FROM build_facts WHERE coalesce(frequency, '') = ''"
    )
    fact_counts = row_counts(run_duckdb_sql(data_dir, missing_frequency_sql))
    proposal_rows = proposals.collect()
    assert sum(row.n_facts for row in proposal_rows) == fact_counts.total()
    assert len(proposal_rows) < len(fact_counts) / 2
    for row in filter(lambda row: row.file_pattern, proposal_rows):
        folder, _, name = row.example_path.rpartition("\\")
        stem = name.replace(f".{row.file_ext}", "") if folder else name
        assert wildcard_match(row.file_pattern, stem, "%*")


def test_applying_proposals_fills_frequencies_without_adding_facts(
    spark, data_dir, proposals
):
    tables = Tables(spark, data_dir)
    schedule_proposals_df = proposals.filter("action = 'fill_schedule'")
    updated_datasets_df = (
        tables["datasets"]
        .join(
            schedule_proposals_df.selectExpr(*DATASET_KEY, "schedule AS new"),
            DATASET_KEY,
            "left",
        )
        .withColumn(
            "schedule", F.expr("coalesce(nullif(rtrim(schedule), ''), new, schedule)")
        )
    )
    new_ids = dict.fromkeys(["dataset_id", "detail_id"], F.xxhash64(*proposals.columns))
    entry_proposals_df = proposals.filter("action IN ('add_pattern', 'add_map')")
    new_entries_df = entry_proposals_df.withColumns(new_ids | {"active": F.lit(True)})
    catalog_tables = {"datasets": updated_datasets_df} | {
        name: tables[name] for name in ("dataset_details", "maps")
    }
    updated_tables = {
        name: df.unionByName(new_entries_df, True)
        for name, df in catalog_tables.items()
    }

    def summarize_facts(input_tables):
        facts = FactBuild.for_active_tenants(input_tables, JANUARY).facts().collect()
        n_missing = sum(not fact.frequency for fact in facts)
        return Counter((fact.tenant, fact.path) for fact in facts), n_missing

    (counts_before, n_missing_before), (counts_after, n_missing_after) = (
        summarize_facts(tables),
        summarize_facts(tables.replace(**updated_tables)),
    )
    expected_fix_counts = [
        sum(row.n_facts for row in df.collect())
        for df in (schedule_proposals_df, entry_proposals_df)
    ]
    assert (
        all(expected_fix_counts)
        and n_missing_after
        <= n_missing_before - sum(expected_fix_counts)
        < 0.3 * n_missing_before
    )
    assert counts_after <= counts_before and counts_after.keys() == counts_before.keys()
