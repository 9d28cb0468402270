"""Tests that a hot key with a third of the rows is split across partitions without changing results."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from dockclock.operators import ordered, quantiles, skew
from tests.support import at, row_counts, create_dataframe

KEY_VALUE_SCHEMA = "key string, value long"


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: a hot key with many duplicates, a hot null key, and many rare keys."""
    rng = random.Random(6)
    hot_key_rows = [("hot", rng.choice([7, rng.randrange(1000)])) for _ in range(200)]
    null_key_rows = [(None, rng.randrange(50)) for _ in range(41)]
    return (
        hot_key_rows
        + null_key_rows
        + [(f"k{n % 120}", rng.randrange(-9, 9)) for n in range(360)]
    )


def group_by_key(rows):
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append(value)
    return groups


def test_detects_only_hot_keys(spark, strained_spark, rows):
    assert not skew.find_hot_keys(
        ["key"], create_dataframe(spark, KEY_VALUE_SCHEMA, rows)
    )
    skewed_df = create_dataframe(strained_spark, KEY_VALUE_SCHEMA, rows)
    _, hot_df = skew.find_hot_keys(["key"], skewed_df).split(
        skewed_df, F.xxhash64("key")
    )
    assert set(row_counts(hot_df, "key")) == {("hot",), (None,)}


def test_left_join_all_matches_left_join_and_splits_hot_key(strained_spark, rows):
    right_df = create_dataframe(strained_spark, KEY_VALUE_SCHEMA, rows)
    keys = ["hot", "hot", None, "k1", "absent", *["only on the left"] * 9]
    left_df = create_dataframe(strained_spark, "key string", zip(keys))
    key_hash = F.xxhash64("key")
    regular_df, tiled_df = skew.left_join_all(
        left_df, key_hash, skew.JoinSpec(right_df, ["key"], key_hash)
    )
    joined_df = regular_df.union(tiled_df)
    assert row_counts(joined_df) == row_counts(left_df.join(right_df, "key", "left"))
    key_partitions = row_counts(joined_df.select("key", F.spark_partition_id()))
    assert (
        len([partition_id for key, partition_id in key_partitions if key == "hot"]) > 1
    )


def test_join_with_aggregate_uses_aqe_skew_join(spark, capsys):
    session = spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "20k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "shuffle.partitions": "50",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    ids_df = session.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) / 2 AS v"
    )
    counts_df = skewed_df.groupBy("key").count()
    joined_df = skew.equi_join(skewed_df, counts_df, ["key"], "left").agg(
        F.max("count"), F.sum("v")
    )
    assert joined_df.collect()[0][0] == 30_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_equi_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        skew.equi_join(
            create_dataframe(spark, "key int", [(1,)]),
            create_dataframe(spark, "key long", [(1,)]),
            ["key"],
        )


def test_running_aggregates_span_hot_key_partitions(strained_spark, rows):
    skewed_df = create_dataframe(strained_spark, KEY_VALUE_SCHEMA, rows)
    result_df = ordered.with_running_aggregates(
        skewed_df,
        ["key"],
        ["value"],
        skew.find_hot_keys(["key"], skewed_df),
        n_before=ordered.sum_before(F.lit(1)),
        previous=ordered.max_before("value"),
        total=ordered.group_sum("value"),
    )
    assert row_counts(result_df) == Counter(
        (key, value, n, values[n - 1] if n else None, sum(values))
        for key, values in group_by_key(rows).items()
        for n, value in enumerate(values)
    )


def test_quantiles_are_exact(strained_spark, rows):
    counts_df = quantiles.count_by(
        create_dataframe(strained_spark, KEY_VALUE_SCHEMA, rows), "key", "value"
    )
    result_df = (
        quantiles.with_cumulative_counts(
            counts_df, ["key"], "value", skew.find_hot_keys(["key"], counts_df)
        )
        .groupBy("key")
        .agg(quantiles.twice_median("value") / 2, quantiles.quantile("value", 95))
    )
    assert row_counts(result_df) == Counter(
        (key, statistics.median(values), values[math.ceil(len(values) * 95 / 100) - 1])
        for key, values in group_by_key(rows).items()
    )


def test_tiled_join_emits_each_pair_once(spark, rows):
    left_df = create_dataframe(spark, KEY_VALUE_SCHEMA, rows)
    right_df = create_dataframe(spark, "key string, other long", rows[150:])
    assert row_counts(skew.tiled_join(left_df, right_df, ["key"], 9)) == row_counts(
        left_df.join(right_df, "key")
    )
