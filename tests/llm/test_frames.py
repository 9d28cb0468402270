"""Tests for the join, tiling, sampling and connected-component helpers used by the operators."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from dockclock.llm import frames
from dockclock.llm.components import UnionFind, find_component_roots
from tests.llm.support import smallest_reachable
from tests.support import row_counts, create_dataframe


def test_salted_join_spreads_hot_key_across_partitions(strained_spark):
    skewed_df = strained_spark.range(900).selectExpr(
        "id", "if(id < 600, NULL, id) AS key"
    )
    lookup_df = create_dataframe(
        strained_spark, "key long, answer string", [(None, "hot"), (601, "rare")]
    )
    join_keys = {"key": F.col("key")}
    outputs = frames.struct_field_outputs(["answer"])
    joined_df = frames.salted_lookup_join(
        skewed_df, lookup_df, join_keys, "id", outputs
    )
    assert row_counts(joined_df, "answer") == {
        ("hot",): 600,
        ("rare",): 1,
        (None,): 299,
    }
    assert max(row_counts(joined_df, "answer", F.spark_partition_id()).values()) < 400


def test_tiles_are_bounded_and_cover_each_probe_entry_pair_once(spark):
    records_df = spark.range(400).selectExpr(
        "id", "if(id < 300, 0, id % 7) key", "id % 3 = 0 is_probe"
    )
    tiled_df = frames.in_tiles(records_df, ["key"], "id", tile_rows=20)

    def count_pairs(df, join_keys):
        probes_df = df.filter("is_probe").withColumnRenamed("id", "probe")
        return row_counts(
            probes_df.join(df.filter("NOT is_probe"), join_keys), "probe", "id"
        )

    assert count_pairs(tiled_df, ["key", *frames.TILE_KEY]) == count_pairs(
        records_df, ["key"]
    )
    assert max(row_counts(tiled_df, "key", *frames.TILE_KEY).values()) < 70


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        frames.bounded_sample(spark.range(0, 999, 1, n), 0.5, 40) for n in (1, 7)
    )
    assert (
        row_counts(single_partition_df) == row_counts(multi_partition_df)
        and single_partition_df.count() == 40
    )


def test_finds_connected_components_of_long_chains_hubs_and_random_edges(
    strained_spark,
):
    rng = random.Random(1)
    chain = rng.sample(range(-(2**62), 2**62 - 1), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, n) for n in range(1000, 1200)),
        (7, 7),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    roots_df = find_component_roots(
        create_dataframe(strained_spark, "a long, b long", edges * 2)
    )
    assert row_counts(roots_df) == Counter(
        (node, root) for node, root in expected.items() if node != root
    )

    union_find = UnionFind(np.array(edges).ravel())
    for edge_indices in np.array_split(np.arange(len(edges)), 4):
        union_find.link(2 * edge_indices, 2 * edge_indices + 1)
    assert dict(zip(union_find.nodes, union_find.roots(), strict=True)) == expected
