"""Tests for arrival time recovery by fuzzy name matching, against a brute-force reference."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from dockclock.quality import name_search
from dockclock.quality.recovery import recover_unknown_landings
from tests.brute_force import edit_distance
from tests.support import at, row_counts, create_dataframe


def expected_matches(loads, scans, max_distance):
    expected = set()
    for name, load_end in loads:
        candidates = [
            (edit_distance(name, scan_name), landed_at, scan_name)
            for scan_name, landed_at in scans
            if load_end - timedelta(days=15) <= landed_at <= load_end
        ]
        if candidates and min(candidates)[0] <= max_distance:
            expected.add((name, load_end, *min(candidates)))
    return Counter(expected)


def actual_matches(spark, loads, scans, **options):
    common_columns = {"tenant": F.lit("A"), "file_size": F.lit(9)}
    result_df = recover_unknown_landings(
        create_dataframe(
            spark, "path string, load_end timestamp_ntz", loads
        ).withColumns(common_columns),
        create_dataframe(
            spark, "file_name string, landed_at timestamp_ntz", scans
        ).withColumns(common_columns),
        **options,
    )
    return row_counts(
        result_df, "path", "load_end", "distance", "landed_at", "matched_name"
    )


def random_day(rng):
    return at("01-01 00:00") + timedelta(days=rng.randrange(40))


@pytest.mark.parametrize("scans_per_share", [500, 7])
def test_recovery_is_exact_when_all_files_have_same_size(spark, scans_per_share):
    rng = random.Random(7)

    def generate_files(n_files):
        return [
            ("".join(rng.choices("abé", k=rng.randint(1, 14))), random_day(rng))
            for _ in range(n_files)
        ]

    scans = generate_files(150)
    loads = generate_files(80)
    expected = expected_matches(loads, scans, 3)
    assert {row[2] for row in expected} == {0, 1, 2, 3}
    actual = actual_matches(
        spark, loads, scans, max_distance=3, scans_per_share=scans_per_share
    )
    assert actual == expected


def test_numbered_names_match_closest_then_earliest_scan(spark):
    rng = random.Random(8)

    def generate_files(n_files, feeds, suffixes):
        names = (
            f"{rng.choice(feeds)}_{rng.randrange(10**5)}{rng.choice(suffixes)}.csv"
            for _ in range(n_files)
        )
        return [(name, random_day(rng)) for name in [*names, "", *["done.flag"] * 12]]

    scans = generate_files(300, ["sales", "sale2", "склад"], [""])
    loads = generate_files(
        60, ["sales", "stock", "general_ledger"], ["", "_v2", " (again)"]
    )
    expected = expected_matches(loads, scans, 10)
    assert {0, 2, 5, 10} <= {row[2] for row in expected} and len(expected) < len(
        set(loads)
    )
    assert actual_matches(spark, loads, scans, scans_per_share=7) == expected


def test_names_with_random_ids_yield_few_candidates_without_missing_matches(
    spark, monkeypatch
):
    rng = random.Random(9)

    def apply_random_edits(name, n_edits):
        for _ in range(n_edits):
            position = rng.randrange(len(name))
            name = (
                name[:position]
                + rng.choice(["", "x"])
                + name[position + rng.randint(0, 1) :]
            )
        return name

    scans = [
        (f"export_{rng.getrandbits(128):032x}.csv", at("01-10 00:00"))
        for _ in range(600)
    ]
    loads = [(apply_random_edits(scans[n][0], n), at("01-10 06:00")) for n in range(24)]
    expected = expected_matches(loads, scans, 10)
    assert len({row[2] for row in expected}) > 8 and len(expected) < len(loads)

    candidate_dfs = []
    tiled_join = name_search.tiled_join
    monkeypatch.setattr(
        name_search,
        "tiled_join",
        lambda *args: candidate_dfs.append(tiled_join(*args)) or candidate_dfs[-1],
    )
    assert actual_matches(spark, loads, scans) == expected
    assert sum(df.count() for df in candidate_dfs) < 0.1 * len(loads) * len(scans)
