"""Tests for wildcard patterns and the substring and catalog joins against a brute-force matcher."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockclock.functions.wildcards import escape_wildcards, matches_regex, to_regex
from dockclock.operators import catalog
from dockclock.operators.substring_join import (
    build_candidate_pairs,
    find_smallest_matching_path,
)
from tests.brute_force import wildcard_match
from tests.support import row_counts, evaluate_expression, create_dataframe

PATTERN_TEXT_SCHEMA = "pattern string, text string"
NAMES = "tenant string, name string"
PATHS = "tenant string, path string"
ALPHABET = "aab-^]\\.*é在😀\n&"
WILDCARDS = [
    "%",
    "_",
    "_",
    "[",
    "[a-b]",
    "[^a]",
    "[b-a]",
    "[]",
    "[^]",
    "[a&&b]",
    "[\\]",
    "[a-]",
]


def random_text(rng, max_length):
    return "".join(rng.choices(ALPHABET, k=rng.randint(0, max_length)))


def replace_with_wildcards(rng, text):
    """Randomly replace some characters in the text with wildcards."""
    return "".join(
        rng.choice(WILDCARDS) if rng.random() < 0.2 else char for char in text
    )


@pytest.mark.parametrize("any_run", ["%", "%*"])
def test_regex_matches_brute_force(spark, any_run):
    rng = random.Random(1)
    texts = [random_text(rng, 6) for _ in range(4000)]
    pairs = [(replace_with_wildcards(rng, text), text) for text in texts]
    expected = [wildcard_match(pattern, text, any_run) for pattern, text in pairs]
    assert 1000 < sum(expected) < 3500
    matches = matches_regex("text", to_regex("pattern", any_run))
    assert evaluate_expression(spark, PATTERN_TEXT_SCHEMA, pairs, matches) == expected


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    pairs = [("%a" * 30 + "%b", "a" * 600)]
    assert evaluate_expression(
        spark, PATTERN_TEXT_SCHEMA, pairs, matches_regex("text", to_regex("pattern"))
    ) == [False]


def test_escaped_pattern_matches_only_literal_text(spark):
    pairs = [("a_[1]%*", "a_[1]%*"), ("a_b", "axb"), ("a*", "ab")]
    regex = to_regex(escape_wildcards("pattern"), "%*")
    assert evaluate_expression(
        spark, PATTERN_TEXT_SCHEMA, pairs, matches_regex("text", regex)
    ) == [True, False, False]


def test_substring_join_matches_brute_force(strained_spark):
    rng = random.Random(2)
    paths = [(rng.choice("AB"), random_text(rng, 24)) for _ in range(150)]
    paths += [("A", ""), ("A", r"x\a_1[draft.gz.csv"), ("A", r"x\a-1.gz\piece.csv")]
    names = {
        (rng.choice("ABC"), replace_with_wildcards(rng, p[rng.randint(0, 6) :][:14]))
        for _, p in paths * 8
    }
    names |= {
        ("A", name) for name in ("", "%", "___", "a_1[draft.gz", "a_1.gz", "_" * 30)
    }

    expected = Counter()
    for tenant, name in names:
        matching_paths = [
            p for t, p in paths if t == tenant and wildcard_match(f"%{name}%", p)
        ]
        expected.update([(tenant, name, min(matching_paths))] if matching_paths else [])

    result_df = find_smallest_matching_path(
        create_dataframe(strained_spark, NAMES, [*names, ("A", None)]),
        create_dataframe(strained_spark, PATHS, paths),
    )
    assert len(expected) > 100
    assert row_counts(result_df) == expected


@pytest.mark.parametrize(
    "feed", ["weekly_discount_10%_{:05}.csv", "%{:05}_[a-z]%.csv", "sales [{:05}]"]
)
def test_candidate_pairs_scale_linearly_for_wildcard_names(spark, feed):
    for n_files in (500, 2000):
        names = [("A", feed.format(number)) for number in range(n_files)]
        paths = [(tenant, f"x\\{name}") for tenant, name in names]
        pairs_df = build_candidate_pairs(
            create_dataframe(spark, NAMES, names), create_dataframe(spark, PATHS, paths)
        )
        assert pairs_df.count() <= n_files


def test_substring_join_is_exact_when_names_share_all_literal_segments(spark):
    names = [("A", f"feed%[{n}]_[{n % 7}].csv") for n in range(300)]
    paths = [("A", f"x\\feed{n // 10}-{n % 10}.csv") for n in range(30, 230)]
    expected = Counter(
        ("A", name, min(path for _, path in paths if wildcard_match(f"%{name}%", path)))
        for _, name in names
    )
    result_df = find_smallest_matching_path(
        create_dataframe(spark, NAMES, names), create_dataframe(spark, PATHS, paths)
    )
    assert row_counts(result_df) == expected


def test_catalog_match_ignores_spaces_before_extension(spark):
    entries = [("A", 7, "M .dtsx", "csv", "sales")]
    schema = "tenant string, map_id long, map_name string, file_ext string, file_pattern string"
    index = catalog.build_catalog_index(
        create_dataframe(spark, schema, entries), ["map_id"]
    )
    loads = [
        (r"x\sales .csv", "m.dtsx"),
        (r"x\sales.csv", r"c:\m  .dtsx"),
        (r"x\ sales.csv", "m"),
    ]
    loads_df = create_dataframe(
        spark, "path string, map_name string", loads
    ).withColumn("tenant", F.lit("A"))
    assert set(
        row_counts(catalog.match_catalog(loads_df, index), "path", "map_name")
    ) == set(loads[:2])


@pytest.mark.parametrize("n_entries", [20, 256])
def test_catalog_match_is_exact_regardless_of_entries_per_map(spark, n_entries):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(40)]
    entries = [
        (
            map_id,
            replace_with_wildcards(rng, rng.choice(stems)),
            rng.choice(["csv", "CSV ", "txt", None]),
        )
        for map_id in range(n_entries)
    ]
    paths = [rng.choice([f"x\\{stem}.csv", f"x\\{stem}.txt", stem]) for stem in stems]

    def matches_entry(path, pattern, ext):
        if "\\" in path:
            path = ext and path[2:].replace("." + ext.strip().lower(), "")
        return path is not None and wildcard_match(pattern, path, "%*")

    expected = Counter(
        (path, map_id)
        for path in paths
        for map_id in [
            n for n, pattern, ext in entries if matches_entry(path, pattern, ext)
        ]
        or [None]
    )
    common_columns = {"tenant": F.lit("A"), "map_name": F.lit("m.dtsx")}
    entries_df = create_dataframe(
        spark, "map_id long, file_pattern string, file_ext string", entries
    )
    index = catalog.build_catalog_index(
        entries_df.withColumns(
            common_columns | {"dataset_id": F.lit(1), "schedule": F.lit("Daily")}
        )
    )
    loads_df = create_dataframe(spark, "path string", zip(paths)).withColumns(
        common_columns
    )
    assert (
        row_counts(
            catalog.match_catalog(loads_df, index, "left"), "path", "entry.map_id"
        )
        == expected
    )
