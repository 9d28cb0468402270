"""Tests for top-k maximum inner product search against brute-force pairwise scoring."""

import math
from collections import Counter

import numpy as np
import pytest

from dockclock.llm import queries, search
from dockclock.llm.search import top_inner_products
from tests.llm.support import with_clashing_columns
from tests.support import (
    assert_arrow_tables_equal,
    row_counts,
    create_dataframe,
    run_duckdb_sql,
)

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def expected_top_k(query_rows, corpus_rows, k):
    expected = Counter()
    for query_id, query in query_rows:
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        expected.update(
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        )
    return expected


def test_search_matches_duckdb_on_sample_vectors(spark, data_dir):
    expected = run_duckdb_sql(data_dir, queries.TOP_INNER_PRODUCTS_SQL)
    assert_arrow_tables_equal(queries.top_k_search(spark, data_dir).toArrow(), expected)


def test_clustered_vectors_are_routed_only_to_nearby_query_groups(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centroids = np.vstack([np.eye(8), -np.eye(8)]) * 10_000
    vectors = centroids[rng.integers(16, size=1500)] + rng.integers(-20, 20, (1500, 8))
    rows = list(enumerate(vectors.astype(int).tolist()))
    routed_dfs = []
    original_in_tiles = search.in_tiles
    monkeypatch.setattr(
        search,
        "in_tiles",
        lambda *args: routed_dfs.append(args[0]) or original_in_tiles(*args),
    )
    query_df = create_dataframe(spark, VECTOR_SCHEMA, rows[::10])
    corpus_df = create_dataframe(spark, VECTOR_SCHEMA, rows)
    result_df = top_inner_products(
        query_df, corpus_df, 5, n_pivots=128, group_queries=8
    )
    assert row_counts(result_df) == expected_top_k(rows[::10], rows, 5)
    group_counts = row_counts(routed_dfs[0].filter("NOT is_probe"), "group")
    assert len(group_counts) > 10 and group_counts.total() < 0.25 * len(
        group_counts
    ) * len(rows)


def test_handles_ties_duplicates_and_varying_norms_across_tiles(strained_spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2, 3, (400, 3)) * rng.integers(1, 9, (400, 1))
    vectors[::3] = [16, 16, -16]
    rows = list(zip(rng.permutation(400).tolist(), vectors.tolist(), strict=True))
    query_rows = [*rows[:60], (-1, [0, 0, 0])]
    input_dfs = (
        create_dataframe(strained_spark, VECTOR_SCHEMA, input_rows)
        for input_rows in (query_rows, rows)
    )
    result_df = top_inner_products(
        *input_dfs, 7, n_pivots=12, group_queries=20, tile_rows=25
    )
    assert row_counts(result_df) == expected_top_k(query_rows, rows, 7)


def test_handles_edge_case_rows_large_scores_and_column_collisions(spark):
    valid_rows = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [5]), (4, [])]
    edge_case_rows = [
        (None, [1]),
        (5, None),
        (6, [1, None]),
        (7, [2**62, 0]),
        (3, [4]),
        valid_rows[0],
    ]
    df = with_clashing_columns(
        create_dataframe(spark, VECTOR_SCHEMA, valid_rows + edge_case_rows)
    )
    assert row_counts(top_inner_products(df, df)) == expected_top_k(
        valid_rows, valid_rows, 20
    )


def test_ignores_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [-0.001]),
        (1, [0.5]),
        (20, [math.nan]),
        (3, [math.inf]),
        (40, [None]),
        (5, None),
    ]
    df = create_dataframe(spark, "vec_id long, embedding array<float>", rows)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert list(row_counts(queries.top_k_search(spark, str(tmp_path)))) == [
        (0, 1, 1, -32)
    ]


def test_empty_query_set_or_corpus_returns_no_rows(spark):
    empty_df = create_dataframe(spark, VECTOR_SCHEMA, [])
    one_row_df = create_dataframe(spark, VECTOR_SCHEMA, [(1, [1])])
    for input_dfs in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (empty_df, empty_df),
        (one_row_df, one_row_df),
    ):
        assert top_inner_products(*input_dfs).isEmpty()


def test_rejects_float_vectors_instead_of_truncating(spark):
    df = create_dataframe(spark, "vec_id long, embedding array<float>", [(1, [0.5])])
    with pytest.raises(TypeError, match="integers"):
        top_inner_products(df, df)
