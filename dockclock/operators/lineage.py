"""Lineage of processing steps: a step is downstream of another when it reads that step's output."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.functions.text import is_in_normalized
from dockclock.keys import INPUT_KEY
from dockclock.operators.graph import traverse_from_origins, choose_hops_per_pass
from dockclock.operators.skew import equi_join, find_hot_keys
from dockclock.operators.substring_join import find_smallest_matching_path
from dockclock.operators.tenants import exclude_tenants
from dockclock.sources.scratch import stage, stage_with_metrics

STEP_KEY = ["tenant", "dataset_id", "in_path", "out_path"]


@dataclass(frozen=True)
class Lineage:
    """The result of tracing all lineage chains.

    ``steps`` has one row per dataset, input and output, with the ``function_name``, ``root_name``
    and ``depth`` of the deepest chain ending there. ``failures`` lists the tenants whose chains are
    too deep, each with an ``error_text``; those tenants are excluded from ``steps``.
    """

    steps: DataFrame
    failures: DataFrame

    def without_failed(self, df: DataFrame) -> DataFrame:
        """Filter out rows that belong to failed tenants."""
        return exclude_tenants(df, self.failures)


def deepest_chain(steps: DataFrame, rules: Rules = DEFAULT_RULES) -> Lineage:
    """Trace each step back to the root file name of its longest chain.

    Ties are broken by the smallest root name, then the smallest function name.

    Each pass looks a few hops further upstream. Steps shallower than the pass's maximum depth have
    converged, and only the rest continue. If a tenant has no step at that depth minus one, its
    remaining steps depend on cycles and will never converge, so it fails without iterating up to
    the depth limit.
    """
    is_skewed = bool(find_hot_keys(INPUT_KEY, steps))
    traced = stage(_init_step_depths(steps, is_skewed))
    pass_depth = 2
    converged = []
    failed = []
    while True:
        converged.append(traced.filter(f"depth < {pass_depth}"))
        unconverged, metrics = stage_with_metrics(
            _find_unconverged_tenants(traced, pass_depth, rules),
            n_left=F.expr("sum(if(hopeless, 0, n_left))"),
        )
        failed.append(unconverged.filter("hopeless"))
        if not metrics["n_left"]:
            break
        hops = min(
            choose_hops_per_pass(metrics["n_left"], pass_depth - 1),
            rules.max_chain_depth + 1 - pass_depth,
        )
        remaining = exclude_tenants(traced.filter(f"depth = {pass_depth}"), failed[-1])
        traced = stage(_extend_chains(remaining, hops, is_skewed))
        pass_depth = pass_depth + hops

    error = f"steps form a loop or a chain beyond the depth limit of {rules.max_chain_depth}"
    failures = reduce(DataFrame.union, failed).select(
        "tenant", F.lit(error).alias("error_text")
    )
    return Lineage(
        exclude_tenants(reduce(DataFrame.union, converged), failures), failures
    )


def _find_unconverged_tenants(
    traced: DataFrame, pass_depth: int, rules: Rules
) -> DataFrame:
    """Return tenants with steps at ``pass_depth``, with the step count and a failure flag."""
    should_fail = f"count_if(depth = {pass_depth - 1}) = 0 OR {pass_depth > rules.max_chain_depth} AS hopeless"
    n_remaining = f"count_if(depth = {pass_depth}) AS n_left"
    return (
        traced.groupBy("tenant")
        .agg(F.expr(n_remaining), F.expr(should_fail))
        .filter("n_left > 0")
    )


def _init_step_depths(steps: DataFrame, is_skewed: bool) -> DataFrame:
    """Deduplicate steps and assign depth 2 if another step wrote their input, otherwise depth 1."""
    upstream = steps.groupBy("tenant", F.col("out_path").alias("in_path")).agg(
        F.min("in_name").alias("earlier_name"), F.lit(True).alias("follows")
    )
    partitioned = steps if is_skewed else steps.repartition(*INPUT_KEY)
    deduplicated = partitioned.groupBy(*STEP_KEY).agg(
        F.expr("min(struct(in_name IS NULL, in_name, function_name)) AS own"),
        F.min("function_name").alias("function_name"),
    )
    return _join_by_input(deduplicated, upstream, is_skewed).selectExpr(
        *STEP_KEY,
        "if(follows, function_name, own.function_name) AS function_name",
        "if(follows, earlier_name, own.in_name) AS root_name",
        "if(follows, 2, 1) AS depth",
    )


def _extend_chains(steps: DataFrame, hops: int, is_skewed: bool) -> DataFrame:
    """Update each step's ``depth`` and ``root_name`` from up to ``hops`` upstream steps.

    Only the longest chain ending at each file is propagated, so the row count never exceeds the
    number of steps, regardless of fan-in and fan-out.
    """
    depth = "coalesce(1 - before.shortness, depth)"
    root = "if(before IS NULL, root_name, before.root_name)"
    traced = steps
    longest = _longest_chain("depth", "root_name")
    for _ in range(hops):
        upstream = traced.groupBy("tenant", F.col("out_path").alias("in_path")).agg(
            longest
        )
        traced = _join_by_input(steps, upstream, is_skewed)
        longest = _longest_chain(depth, root)
    return traced.selectExpr(*STEP_KEY, "function_name", root, depth).toDF(
        *steps.columns
    )


def _longest_chain(depth: str, root: str) -> Column:
    """Select the longest chain in a group, breaking ties by the smallest root name."""
    chain = f"struct(-{depth} AS shortness, {root} IS NULL AS nameless, {root} AS root_name)"
    return F.expr(f"min({chain}) AS before")


def _join_by_input(steps: DataFrame, upstream: DataFrame, is_skewed: bool) -> DataFrame:
    """Left-join on the input key, reusing the aggregations' shuffles unless a hot key must be split."""
    join = equi_join if is_skewed else DataFrame.join
    return join(steps, upstream, INPUT_KEY, "left")


def enumerate_chains(steps: DataFrame, lineage: Lineage) -> DataFrame:
    """List every distinct chain by its first step's input, its last step and its depth."""
    root = F.struct(
        F.col("in_name").alias("root_name"), F.col("in_path").alias("root_path")
    )
    first_steps = lineage.without_failed(steps).select(root.alias("origin"), *STEP_KEY)
    downstream_steps = lineage.steps.filter("depth > 1").select(*STEP_KEY)
    start_nodes = first_steps.withColumnRenamed("out_path", "path")
    reached = traverse_from_origins(start_nodes, downstream_steps)
    multi_step_chains = reached.withColumnRenamed("path", "in_path").join(
        downstream_steps, INPUT_KEY
    )
    columns = ["tenant", "origin.*", "dataset_id", "in_path", "out_path"]
    return (
        first_steps.selectExpr(*columns, "1 AS depth")
        .distinct()
        .union(multi_step_chains.selectExpr(*columns, "hops + 2"))
    )


def filter_functions(steps: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the steps whose normalized function name is in ``names``."""
    return steps.filter(is_in_normalized("function_name", names))


def repair_outputs(
    traced: DataFrame, loads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fill in output paths that were not logged, and flag those rows as ``repaired``.

    Copying and unpacking preserve a file's name within the new path, so the output is inferred as
    the smallest loaded path that contains the chain's root name.
    """
    missing_output = traced.filter(F.isnull("out_path"))
    repairable = filter_functions(missing_output, rules.repair_functions)
    matches = find_smallest_matching_path(
        repairable.withColumnRenamed("root_name", "name"), loads
    )
    inferred_path = F.when(
        is_in_normalized("function_name", rules.repair_functions), F.col("path")
    )
    matches_by_root = matches.withColumnRenamed("name", "root_name")
    repaired = (
        equi_join(missing_output, matches_by_root, ["tenant", "root_name"], "left")
        .withColumns({"out_path": inferred_path, "repaired": inferred_path.isNotNull()})
        .drop("path")
    )
    with_output = traced.filter(F.isnotnull("out_path")).withColumn(
        "repaired", F.lit(False)
    )
    return with_output.unionByName(repaired)
