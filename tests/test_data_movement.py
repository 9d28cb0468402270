"""Tests that a fact build minimizes shuffles and filters out unmatched rows before shuffling."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dockclock import Tables
from dockclock.operators import skew
from dockclock.operators.sieve import BitmapFilter
from dockclock.plans.fact_build import FactBuild
from tests.support import JANUARY, at, row_counts, create_dataframe, write_input_tables

LOAD_END = at("01-11 00:30")


def make_load_records(file_names):
    return [
        dict(file_name=f"x\\{name}", load_start=LOAD_END, load_end=LOAD_END)
        for name in file_names
    ]


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS id")
    key = F.xxhash64("id")
    build_side_df = df.filter("id IS NULL OR id % 20 = 0")
    bitmap_filter = BitmapFilter.of(build_side_df, key)
    passing_rows = row_counts(bitmap_filter.passing(df, key))
    assert row_counts(build_side_df) <= passing_rows and passing_rows.total() < 3000
    assert passing_rows + row_counts(bitmap_filter.held_back(df, key)) == row_counts(df)
    assert BitmapFilter.of(df.limit(0), key).held_back(df, key).count() == 20_000


def test_joins_on_different_keys_shuffle_left_side_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df = create_dataframe(
        session, "a string, b string", [("k", "K"), ("K", "k"), (None, None)]
    )
    right_a_df = create_dataframe(
        session, "a string, x long", [("k", 1), ("k", 2), (None, 3)]
    )
    right_b_df = create_dataframe(session, "b string, y long", [("k", 4)])
    hash_a, hash_b = (F.xxhash64(F.lower(key)) for key in "ab")
    [joined_df] = skew.left_join_all(
        left_df,
        hash_a,
        skew.JoinSpec(right_a_df, ["a"], hash_a),
        skew.JoinSpec(right_b_df, ["b"], hash_b),
    )
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
    expected = [
        ("k", "K", 1, None),
        ("k", "K", 2, None),
        ("K", "k", None, 4),
        (None,) * 4,
    ]
    assert row_counts(joined_df) == Counter(expected)


def test_jobs_and_steps_without_loads_are_filtered_before_join(spark, tmp_path):
    file_names = [f"file{number}" for number in range(2000)]
    job = dict(log_folder="x", function_name="Load", started_at=LOAD_END)
    step = dict(
        in_folder="y", out_folder="x", function_name="Copy-File", started_at=LOAD_END
    )
    records = {
        "load_log": make_load_records(file_names[:100]),
        "job_log": [job | {"loaded_file": name} for name in file_names],
        "step_log": [step | {"in_name": name, "out_name": name} for name in file_names],
    }
    build = FactBuild(Tables(spark, write_input_tables(tmp_path, records)), JANUARY)
    assert 100 <= build.job_match.rows.count() < 400
    assert 100 <= build.load_producers.count() < 400


def test_timed_counts_shuffles_loads_once_for_all_joins(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = Tables(
        session, write_input_tables(tmp_path, {"load_log": make_load_records("ab")})
    )
    FactBuild(tables, JANUARY).timed_counts().explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    shuffles = [
        node for node in plan_nodes if ") Exchange\n" in node and "load_end" in node
    ]
    assert len([node for node in shuffles if "hashpartitioning(_group" in node]) == 1
    assert not [node for node in shuffles if "path#" in node.partition("Arguments:")[2]]
