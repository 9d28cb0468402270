"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from dockclock.llm import queries
from dockclock.llm.embeddings import find_near_duplicate_vectors
from dockclock.llm.quantisation import InvertedIndex
from dockclock.llm.vectors import l2_normalize
from tests.llm.support import (
    assert_passed_through,
    smallest_reachable,
    with_clashing_columns,
)
from tests.support import row_counts, create_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<double>, kind int"


def with_similar_vectors(vectors, rng, cosine_range):
    """Append one neighbour per unit vector, with cosine similarity drawn from ``cosine_range``."""
    directions = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        directions - vectors * (directions * vectors).sum(1, keepdims=True)
    )
    cosine = rng.uniform(*cosine_range, (len(vectors), 1))
    return np.vstack([vectors, cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal])


def expected_links(vectors, labels):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = smallest_reachable(range(len(vectors)), np.argwhere(adjacency).tolist())
    return adjacency.sum(1) - 1, np.array([roots[row] for row in range(len(vectors))])


def actual_links(spark, vectors, labels, **options):
    df = create_dataframe(
        spark,
        VECTOR_SCHEMA,
        zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True),
    )
    result = (
        find_near_duplicate_vectors(df, label_col="kind", **options)
        .toArrow()
        .sort_by("vec_id")
    )
    return result["n_links"].to_numpy(), result["component_id"].to_numpy()


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    vectors = with_similar_vectors(
        l2_normalize(rng.standard_normal((2000, 64))), rng, (0.925, 0.94)
    )
    labels = np.zeros(len(vectors), int)
    expected, _ = expected_links(vectors, labels)
    actual, _ = actual_links(spark, vectors, labels, list_rows=32, sample_rows=1000)
    assert expected.sum() > 2000 and (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum()


@pytest.mark.parametrize("recall", [0.999, 1])
def test_duplicate_and_near_duplicate_clusters_have_exact_counts_across_tiles(
    strained_spark, recall
):
    rng = np.random.default_rng(2)
    angles = np.linspace(0, 2, 30)[:, None]
    arc = np.cos(angles) * np.eye(12)[0] + np.sin(angles) * np.eye(12)[7]
    near_duplicates = 1 + 0.1 * rng.standard_normal((150, 12))
    vectors = np.vstack(
        [arc, near_duplicates, np.ones((100, 12)), rng.standard_normal((150, 12))]
    )
    vectors, labels = rng.permutation(vectors), rng.integers(2, size=len(vectors))
    actual = actual_links(
        strained_spark, vectors, labels, recall=recall, list_rows=20, tile_rows=30
    )
    np.testing.assert_array_equal(actual, expected_links(vectors, labels))


def test_index_probes_few_lists_and_quantised_codes_prune_most_candidates():
    rng = np.random.default_rng(3)
    vectors = l2_normalize(rng.standard_normal((6000, 64))).astype(np.float32)
    index = InvertedIndex.fit(vectors[:4000], 1024, 8, cosine=0.93, recall=0.999)
    assert index.probes(vectors[4000:])[1].mean() < 0.1 * 1024

    index = InvertedIndex.fit(vectors[:4000], 1, 8, cosine=0.93, recall=0.999)
    candidates = vectors[4000:5000]
    query_vectors = vectors[5000:]
    _, codes, error = index.file(candidates)
    lower_bounds = (
        np.sqrt(index.squared_distances(query_vectors, 0, codes)) - error[:, None]
    )
    assert (lower_bounds <= np.sqrt(2 - 2 * candidates @ query_vectors.T) + 1e-5).all()
    assert (lower_bounds > math.sqrt(2 - 2 * 0.93)).mean() > 0.99


def test_handles_edge_case_rows_and_column_collisions(spark):
    linked_rows = [(3, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [1e300, 1e290]), (5, [1e-300])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        (*row, 1)
        for row in [
            *linked_rows,
            *enumerate(invalid_vectors * 2, 10),
            (None, [1.0, 0.0]),
        ]
    ]
    rows += [(0, [1.0, 0.0], None), (1, [1.0, 0.0], None), (2, [1.0, 0.0], 2)]
    result_df = find_near_duplicate_vectors(
        with_clashing_columns(create_dataframe(spark, VECTOR_SCHEMA, rows)),
        label_col="kind",
    )
    expected = Counter((vec_id, 3, 3, vec_id == 3) for vec_id, _ in linked_rows)
    expected.update(
        (vec_id, 0, vec_id, True) for vec_id, *_ in rows[len(linked_rows) :]
    )
    assert (
        row_counts(result_df, "vec_id", "n_links", "component_id", "kept") == expected
    )
    assert_passed_through(result_df, "n_links")


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_empty_or_single_row_input_has_no_links(spark, rows):
    result_df = find_near_duplicate_vectors(
        create_dataframe(spark, VECTOR_SCHEMA, rows)
    )
    assert list(row_counts(result_df, "n_links", "component_id", "kept")) == [
        (0, 1, True)
    ] * len(rows)


def test_dedup_matches_brute_force_on_sample_vectors(spark, data_dir):
    table = queries.read(spark, data_dir, "embeddings").toArrow().sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    n_links, root_indices = expected_links(vectors, table["label"].to_numpy())
    actual = queries.embedding_dedup(spark, data_dir).toArrow().sort_by("vec_id")
    assert actual["n_links"].to_pylist() == n_links.tolist()
    assert (
        actual["component_id"].to_pylist()
        == table["vec_id"].take(root_indices).to_pylist()
    )
