"""Tests for result storage, scratch tables, keyed tables and incremental merges."""

import csv
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from dockclock import Tables
from dockclock.operators.sieve import prefilter_by_keys
from dockclock.operators.staging import attempts_as_loads, collapse_loads
from dockclock.plans import current_state
from dockclock.quality.validation import LAYOUTS, validate_logs
from dockclock.session import collect_bounded, run_concurrently
from dockclock.sources import scratch
from dockclock.sources.keyed_table import KeyedTable
from dockclock.sources.schemas import LONG, TEXT, schema_of
from dockclock.sources.store import SUCCESS_MARKER_SETTING
from tests.support import (
    at,
    row_counts,
    list_data_files,
    create_dataframe,
    count_rows_per_file,
    create_input_table,
)

KEY_VALUE_SCHEMA = "key string, value long"


def open_key_value_table(store, **options):
    return KeyedTable(
        store, "pairs", schema_of(key=TEXT, value=LONG), ["key"], **options
    )


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    assert scratch.stage(session.range(5)).count() == 5
    assert list_data_files(tmp_path)


def test_scratch_scope_deletes_only_its_own_files_across_threads(spark):
    def get_input_files(staged_df):
        return [Path(urlparse(file).path) for file in staged_df.inputFiles()]

    existing_files = get_input_files(scratch.stage(spark.range(1)))
    with scratch.scratch_scope():
        (scoped_files,) = run_concurrently(
            spark, lambda: get_input_files(scratch.stage(spark.range(1)))
        )
        assert all(file.exists() for file in scoped_files)
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert all(file.exists() for file in existing_files)


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    context = spark.sparkContext

    def get_and_overwrite_property():
        inherited = context.getLocalProperty("team")
        context.setLocalProperty("team", "someone else")
        return inherited

    context.setLocalProperty("team", "reporting")
    assert run_concurrently(
        spark, get_and_overwrite_property, get_and_overwrite_property, at_once=1
    ) == ["reporting", "reporting"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_when_limit_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 tenants"):
        collect_bounded(spark.range(4), 3, "tenants")


@pytest.mark.parametrize("name", ["", ".", "../other", "a//b"])
def test_store_path_rejects_unsafe_table_names(store, name):
    with pytest.raises(ValueError, match="inside the store"):
        store.path(name)


def test_write_csv_preserves_whitespace_and_special_characters(spark, store):
    path = ' \\\\share\\a, "b"\\ '
    store.write_csv("list", create_dataframe(spark, "path string", [(path,)]))
    (file,) = list_data_files(store.path("list"))
    assert list(csv.reader(file.read_text().splitlines())) == [["path"], [path]]


def test_keyed_table_upserts_deletes_and_compacts(spark, store):
    table = open_key_value_table(store, fan_in=2)
    updates = [
        [("a", 1), (None, 1), ("b", 1)],
        [(None, 2), ("b", -1)],
        [("c", 3)],
        [("b", 4)],
    ]
    updates += [[("a", -1)], [("d", 6)]]
    expected = {}
    for rows in updates:
        table.upsert(
            create_dataframe(spark, KEY_VALUE_SCHEMA, rows), removed=F.col("value") < 0
        )
        expected = {
            key: value for key, value in (expected | dict(rows)).items() if value > 0
        }
        assert row_counts(open_key_value_table(store).read()) == Counter(
            expected.items()
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert set(
        row_counts(
            table.lookup(create_dataframe(spark, "key string", [(None,), ("x",)]))
        )
    ) == {(None, 2)}
    table.clear()
    assert open_key_value_table(store).read().isEmpty()


def test_lookup_prefilter_keeps_all_matching_keys(spark, store):
    source_df = spark.range(5000).selectExpr(
        "nullif(string(id), '0') AS key", "id AS value"
    )
    keys_df = create_dataframe(
        spark, "key string", [(None,), ("7",), ("7",), ("8",), ("absent",)]
    )
    table = open_key_value_table(store)
    table.upsert(source_df)
    table.upsert(
        create_dataframe(spark, KEY_VALUE_SCHEMA, [("7", 70), ("8", 8)]),
        removed=F.col("key") == "8",
    )
    assert row_counts(table.lookup(keys_df)) == Counter([(None, 0), ("7", 70)])
    assert prefilter_by_keys(source_df, keys_df, ["key"]).count() == 3


def test_upsert_commits_version_when_session_disables_success_marker(spark, store):
    session = spark.newSession()
    session.conf.set(SUCCESS_MARKER_SETTING, "false")
    open_key_value_table(store).upsert(
        create_dataframe(session, KEY_VALUE_SCHEMA, [("a", 1)])
    )
    assert open_key_value_table(store).version == 0


def test_uncommitted_version_is_ignored_and_then_replaced(spark, store):
    open_key_value_table(store).upsert(
        create_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    )
    open_key_value_table(store).upsert(
        create_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 2)])
    )
    max(Path(store.path("pairs")).glob("*/_SUCCESS")).unlink()
    assert list(row_counts(open_key_value_table(store).read())) == [("a", 1)]
    open_key_value_table(store).upsert(
        create_dataframe(spark, KEY_VALUE_SCHEMA, [("b", 3)])
    )
    assert set(row_counts(open_key_value_table(store).read())) == {("a", 1), ("b", 3)}


def test_incremental_merge_matches_full_recompute_and_replay_writes_no_rows(
    spark, samples, store
):
    load_log_df = Tables(spark, str(samples / "sf0.001"))["load_log"]
    batches = [
        load_log_df.filter(F.pmod(F.hash("load_start"), F.lit(3)) == n)
        for n in range(3)
    ]
    for batch_df in [*batches, batches[0]]:
        current_state.merge_load_batch(store, batch_df)
    expected_df = collapse_loads(attempts_as_loads(load_log_df))
    assert row_counts(current_state.current_loads(store).read()) == row_counts(
        expected_df
    )
    assert (
        sum(count_rows_per_file(str(max(Path(store.path("current_loads")).iterdir()))))
        == 0
    )


def test_merge_scan_batch_prunes_other_tenant_partitions(spark, store):
    def make_scans(size, *tenants):
        rows = [dict(tenant=tenant, path="a", file_size=size) for tenant in tenants]
        return create_input_table(spark, "file_inventory", rows)

    for size in (1, 2):
        current_state.merge_scan_batch(store, make_scans(size, "", "M", "Z"), str(size))
    # Corrupt tenant M's files so that any read of that partition fails.
    for file in Path(store.path("current_inventory")).glob("*/tenant=M/part-*"):
        file.write_text("not Parquet")
    current_state.merge_scan_batch(
        store, make_scans(1, "").union(make_scans(3, "Z")), "third"
    )
    result_df = current_state.current_inventory(store).lookup(
        make_scans(0, "", "Z").select("tenant", "path")
    )
    assert set(row_counts(result_df, "tenant", "file_size")) == {("", 2), ("Z", 3)}


def test_older_scan_does_not_overwrite_newer_scan(spark, store):
    batches = {
        "new": [dict(path=r"Y:\A", file_size=None, recorded_at=at("01-05 00:00"))],
        "old": [
            dict(path=r"\\share\a", file_size=1, recorded_at=at("01-01 00:00")),
            dict(),
        ],
        "undated": [dict(path=r"y:\a ", file_size=2)],
    }
    for name in [*batches, "old"]:
        current_state.merge_scan_batch(
            store, create_input_table(spark, "file_inventory", batches[name]), name
        )
    inventory_df = current_state.current_inventory(store).read()
    assert list(
        row_counts(
            inventory_df, "file_size", "recorded_at", "first_recorded_at"
        ).elements()
    ) == [(None, at("01-05 00:00"), at("01-01 00:00"))]
    assert store.read("quarantine/current_inventory").count() == 1


def test_validation_preserves_all_rows_across_valid_and_quarantine(
    spark, samples, store
):
    tables = Tables(spark, str(samples / "sf0.001"))
    for _ in range(2):
        validate_logs(tables, store)
    valid = Tables(spark, store.path("valid"))
    quarantined = Tables(spark, store.path("quarantine"))
    for name in LAYOUTS:
        assert row_counts(valid[name]) + row_counts(quarantined[name]) == row_counts(
            tables[name]
        )
