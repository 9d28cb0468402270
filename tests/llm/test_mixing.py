"""Tests for source mixing: per-source targets, integer copy counts and Pareto sampling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockclock.llm import queries
from dockclock.llm.frames import uniform
from dockclock.llm.mixing import cyclic_weights, mix_sources, explode_copies
from tests.llm.support import (
    assert_passed_through,
    make_documents,
    with_clashing_columns,
    split_words,
)
from tests.support import row_counts, create_dataframe, run_duckdb_sql


def weights(spark, *rows):
    return create_dataframe(spark, "source string, weight double", rows)


def redistribute_with_cap(total, weight, caps):
    """Allocate ``total`` by weight, redistributing the excess until no share exceeds its cap."""
    capped = set()
    while True:
        remaining = total - sum(caps[name] for name in capped)
        scale = remaining / sum(weight[name] for name in weight.keys() - capped)
        over_cap = {
            name for name in weight.keys() - capped if scale * weight[name] > caps[name]
        }
        if not over_cap:
            return {
                name: caps[name] if name in capped else scale * weight[name]
                for name in weight
            }
        capped |= over_cap


def test_mix_approximates_targets_and_is_deterministic_on_sample_documents(
    spark, strained_spark, data_dir
):
    docs = row_counts(
        run_duckdb_sql(data_dir, "SELECT doc_id, source, text FROM documents")
    )
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(split_words(text))
    source_weights = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))
    }
    targets = redistribute_with_cap(
        1.5 * sizes.total(), source_weights, {name: 2 * n for name, n in sizes.items()}
    )

    mixed_rows = row_counts(queries.source_mix(spark, data_dir))
    sampled_words = Counter()
    assert {row[:2] for row in mixed_rows} == {
        (doc_id, len(split_words(text))) for doc_id, _, text in docs
    }
    for _, size, source_size, target, n_words, source, copies in mixed_rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert n_words == copies * size and abs(copies - target / source_size) < 1
        sampled_words[source] += n_words
    assert sampled_words == pytest.approx(targets, rel=0.01)
    assert row_counts(queries.source_mix(strained_spark, data_dir)) == mixed_rows


def test_sample_matches_fixed_size_pareto_order_sampling(spark):
    rng = random.Random(2)
    sizes = {doc_id: int(rng.paretovariate(1.2) * 5) for doc_id in range(3000)}
    docs = make_documents(
        spark, [(doc_id, "w " * size) for doc_id, size in sizes.items()]
    )
    mixed_df = mix_sources(docs, weights(spark, ("web", 1.0)), volume=1.5, draws=1)

    expected_words = redistribute_with_cap(
        sum(sizes.values()) / 2, {doc_id: n * n for doc_id, n in sizes.items()}, sizes
    )
    inclusion_probs = {
        doc_id: expected_words[doc_id] / size
        for doc_id, size in sizes.items()
        if expected_words[doc_id] < size
    }
    row_hash = F.xxhash64(F.lit(0), "doc_id", "text")
    uniform_draws = dict(docs.select("doc_id", uniform(row_hash, F.lit(0))).collect())

    def odds(probability):
        return probability / (1 - probability)

    ranked_ids = sorted(
        inclusion_probs,
        key=lambda doc_id: odds(uniform_draws[doc_id]) / odds(inclusion_probs[doc_id]),
    )
    unsampled_ids = set(ranked_ids[math.floor(sum(inclusion_probs.values()) + 0.5) :])
    assert 0 < len(unsampled_ids) < len(inclusion_probs) < len(sizes)
    assert set(row_counts(mixed_df, "doc_id", "copies")) == {
        (doc_id, 2 - (doc_id in unsampled_ids)) for doc_id in sizes
    }


def test_weights_cycle_in_code_point_order_with_nulls_last(strained_spark):
    sources = ["", "B", "a", "src10", "src2", "￿", "😀", None]
    docs = make_documents(strained_spark, [(1, "x", source) for source in sources * 2])
    expected = Counter(zip(sources, [3, 1, 2] * 3, strict=False))
    assert row_counts(cyclic_weights(docs, (3, 1, 2))) == expected


def test_handles_edge_case_rows_and_column_collisions(strained_spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c\td\n", None),
        (2, None, "wordless"),
    ]
    rows += [
        (3, "", None),
        (4, "x y", "unlisted"),
        (5, "x y", "zero"),
        (6, "w " * 99_990, "long"),
    ]
    weight_rows = [
        (None, 1.0),
        (None, 1.0),
        ("wordless", 5.0),
        ("zero", 0.0),
        ("long", 1.0),
    ]
    docs = with_clashing_columns(make_documents(strained_spark, rows))
    mixed_df = mix_sources(
        docs, weights(strained_spark, *weight_rows), volume=0.9, max_copies=3
    )
    assert row_counts(
        mixed_df, "doc_id", "size", "source_size", "target", "copies"
    ) == Counter(
        [
            *((doc_id, 2, 6, 18, 3) for doc_id in (1, 1, None)),
            (2, 0, 0, 0, 0),
            (3, 0, 6, 18, 3),
            (4, 2, 2, 0, 0),
            (5, 2, 2, 0, 0),
            (6, 99_990, 99_990, 89_982, 1),
        ]
    )
    assert row_counts(explode_copies(mixed_df), "copy") == {(1,): 5, (2,): 4, (3,): 4}
    assert_passed_through(mixed_df, "size", "copies")


def test_empty_input_returns_no_rows(spark):
    assert queries.standard_mix(make_documents(spark, [])).isEmpty()
