"""Tests for SimHash fingerprints and near-duplicate edges against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dockclock.llm import queries
from dockclock.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from dockclock.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.support import (
    assert_passed_through,
    make_documents,
    prose,
    smallest_reachable,
    with_clashing_columns,
    split_words,
)
from tests.support import (
    row_counts,
    evaluate_expression,
    create_dataframe,
    run_duckdb_sql,
)


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_simhash_dedup_matches_brute_force_on_sample_with_near_duplicates(
    spark, data_dir, tmp_path
):
    docs = list(
        row_counts(run_duckdb_sql(data_dir, "SELECT doc_id, text FROM documents"))
    )
    docs += [(-1 - doc_id, f"{text} and more") for doc_id, text in docs[:100]]
    make_documents(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = smallest_reachable(fingerprints, edges)
    expected = Counter(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert row_counts(queries.simhash_dedup(spark, str(tmp_path))) == expected


def test_simhash_matches_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\tTWO",
        "a b c d",
        "ÉÀ x \x1c İ",
        "a " * 70_000,
    ]
    texts.append(prose(random.Random(1), 70_000))
    actual = evaluate_expression(spark, "text string", zip(texts), simhash("text"))
    assert actual == [signed(reference_simhash(text)) for text in texts]


@pytest.mark.parametrize(
    ("distance", "n_parts"), [(3, None), (3, 3), (3, 2), (0, None), (6, 4)]
)
def test_hamming_edges_preserve_components_with_skewed_fingerprints(
    spark, distance, n_parts
):
    rng = random.Random(distance)
    fingerprints = [
        rng.getrandbits(64) & rng.choice([-1, *[0xAAAAAAAAAAAAAAAA] * 9])
        for _ in range(700)
    ]
    for _ in range(700):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = set(map(signed, fingerprints))
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= distance
    ]
    edges_df = find_hamming_edges(
        create_dataframe(spark, "fingerprint long", zip(fingerprints)),
        distance,
        n_parts,
        50,
    )
    assert smallest_reachable(fingerprints, row_counts(edges_df)) == smallest_reachable(
        fingerprints, expected_edges
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    cost_increments = np.random.default_rng(1).exponential(size=(3, 5, 200)) ** 3
    costs = np.cumsum(cost_increments, axis=1) - cost_increments[:, :1]
    feasible = [
        choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 3 - 3 + 1
    ]
    for row, actual in enumerate(allocate_thresholds(list(costs), 3).T):
        optimal = min(
            feasible, key=lambda choice: costs[range(3), np.add(choice, 1), row].sum()
        )
        assert tuple(actual) == optimal


def test_correlated_bits_are_grouped_together():
    same_group = np.arange(64)[:, None] % 4 == np.arange(64) % 4
    parts = group_correlated_bits(np.where(same_group, -0.5, 0.01), 4)
    assert sorted(map(sorted, parts)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_handles_edge_case_rows_and_column_name_collisions(strained_spark):
    rows = [
        (None, "a b c"),
        (4, "A B C"),
        (4, "A B C"),
        (9, "a\nb c"),
        (5, None),
        (6, ""),
    ]
    rows += [(None, "no id at all"), (None, "no id at all"), (9, "a namesake")]
    docs_df = with_clashing_columns(make_documents(strained_spark, rows))
    assert row_counts(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == Counter(
        [
            (None, 4),
            (4, 4),
            (4, 4),
            (9, 4),
            (5, 5),
            (6, 5),
            (None, None),
            (None, None),
            (9, 9),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [rows[1], rows[4], rows[6], rows[8]]
    )
    assert_passed_through(deduplicated_df)


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
