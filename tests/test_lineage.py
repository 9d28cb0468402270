"""Tests for lineage tracing, the chain depth limit, and repair of missing output paths."""

import random
from collections import Counter

import pytest

from dockclock import Rules
from dockclock.operators import lineage
from tests.support import row_counts, create_dataframe

STEP_SCHEMA = (
    "tenant string, dataset_id long, in_path string, out_path string, "
    "function_name string, in_name string"
)


def collect_failures(lineage_result):
    return dict(sorted(lineage_result.failures.collect()))


def link(source, target, tenant="A", function="copy-file"):
    return tenant, 1, source, target, function, source


def make_chain(tenant, length):
    return [link(f"f{n}", f"f{n + 1}", tenant) for n in range(length)]


def every_chain(steps):
    """Yield ``(first step, last step, depth)`` for every lineage chain."""
    frontier, depth = {(step, step) for step in steps}, 1
    while frontier:
        yield from ((first, last, depth) for first, last in frontier)
        frontier = {
            (first, step)
            for first, last in frontier
            for step in steps
            if last[3] is not None and (step[0], step[2]) == (last[0], last[3])
        }
        depth += 1


@pytest.fixture(scope="module")
def tangle():
    """Generate a random DAG of steps for two tenants, with merges, splits, duplicates and nulls."""
    rng = random.Random(4)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    steps = []
    for _ in range(220):
        source = rng.randrange(30)
        steps.append(
            (
                rng.choice("AB"),
                maybe_null(rng.randint(1, 2)),
                maybe_null(f"f{source}"),
                maybe_null(f"f{source + rng.randint(1, 6)}"),
                rng.choice(["copy-file", "merge-file"]),
                maybe_null(rng.choice("xyz")),
            )
        )
    return steps


def test_chains_match_brute_force(strained_spark, tangle):
    steps_df = create_dataframe(strained_spark, STEP_SCHEMA, tangle)
    result = lineage.deepest_chain(steps_df)

    best_by_step = {}
    for first, last, depth in every_chain(tangle):
        rank = (-depth, first[5] is None, first[5] or "", last[4])
        if last[:4] not in best_by_step or rank < best_by_step[last[:4]][0]:
            best_by_step[last[:4]] = rank, (*last[:5], first[5], depth)
    assert result.failures.isEmpty()
    assert row_counts(result.steps) == Counter(row for _, row in best_by_step.values())

    chains = {
        (f[0], f[5], f[2], *last[1:4], depth) for f, last, depth in every_chain(tangle)
    }
    assert row_counts(lineage.enumerate_chains(steps_df, result)) == Counter(chains)


def test_cycle_fails_only_affected_tenant(spark):
    steps = [
        *make_chain("A", 3),
        link("a", "a", "B"),
        *make_chain("C", 4),
        link("f4", "f2", "C"),
    ]
    result = lineage.deepest_chain(create_dataframe(spark, STEP_SCHEMA, steps))
    assert list(collect_failures(result)) == ["B", "C"]
    assert "depth limit of 101" in collect_failures(result)["B"]
    assert row_counts(result.steps, "tenant", "root_name", "depth") == Counter(
        ("A", "f0", depth) for depth in (1, 2, 3)
    )


def test_depth_limit_boundary(spark):
    steps = [
        *make_chain("fits", 101),
        *make_chain("over", 101),
        link("f101", None, "over"),
    ]
    result = lineage.deepest_chain(create_dataframe(spark, STEP_SCHEMA, steps))
    assert list(collect_failures(result)) == ["over"]
    assert row_counts(result.steps, "tenant", "depth") == Counter(
        ("fits", n) for n in range(1, 102)
    )


def test_depth_limit_is_configurable(spark):
    steps_df = create_dataframe(
        spark, STEP_SCHEMA, [*make_chain("A", 1), *make_chain("B", 2)]
    )
    assert list(
        collect_failures(lineage.deepest_chain(steps_df, Rules(max_chain_depth=1)))
    ) == ["B"]


def test_repair_selects_smallest_loaded_path_matching_root_name(spark):
    steps = [
        link("a_1.zip", "inner.gz"),
        link("inner.gz", None, function="decompress-file"),
        link("b.zip", None, function="merge-file"),
        link("c.zip", None),
    ]
    loaded_paths = [
        ("A", r"x\a-1.zip\2.csv"),
        ("A", r"x\a-1.zip\1.csv"),
        ("A", "b.zip"),
        ("B", "c.zip"),
    ]
    repaired_df = lineage.repair_outputs(
        lineage.deepest_chain(create_dataframe(spark, STEP_SCHEMA, steps)).steps,
        create_dataframe(spark, "tenant string, path string", loaded_paths),
    )
    assert set(row_counts(repaired_df, "in_path", "out_path", "repaired")) == {
        ("a_1.zip", "inner.gz", False),
        ("inner.gz", r"x\a-1.zip\1.csv", True),
        ("b.zip", None, False),
        ("c.zip", None, False),
    }
