"""Aggregate over all files reachable from an origin in a file graph, counting each file once.

Materializing the transitive closure would pair every file upstream of a merge with every file
downstream of it. Instead, the graph is reduced in three exact steps that accumulate the aggregates.

1. A file with in-degree 1 is reachable exactly when its parent is. It is contracted into its nearest
   upstream *head*: an origin, or a file with in-degree > 1. This removes copies and unpacked archives.
2. A head with a single successor head reuses that successor's aggregates. This removes merges.
3. Heads with the same set of successor heads, their *frontier*, share one search.

The first two steps use pointer jumping, so their number of passes is logarithmic in chain length.
Only the search materializes pairs, and only of distinct frontiers and the heads they reach.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.keys import FILE_KEY, OUTPUT_KEY
from dockclock.operators.skew import equi_join
from dockclock.session import run_concurrently
from dockclock.sources.scratch import stage, stage_with_metrics

FRONTIER_KEY = ["tenant", "frontier"]
VISIT_KEY = [*FRONTIER_KEY, "path"]


@dataclass(frozen=True)
class AggregateSpec:
    """The columns to aggregate with sum and with min. ``hops`` is aggregated with max."""

    sums: Sequence[str]
    minima: Sequence[str]

    @property
    def names(self) -> list[str]:
        return [*self.sums, *self.minima, "hops"]

    def of_group(self, hops_expr: str) -> list[Column]:
        """Return the aggregate expressions for a group of rows."""
        sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in self.sums]
        return [
            *sums,
            *(F.min(name).alias(name) for name in self.minima),
            F.expr(f"{hops_expr} AS hops"),
        ]

    def with_ahead(self) -> dict[str, Column]:
        """Combine a row's aggregates with those in its ``ahead`` struct, ``lead`` hops downstream."""
        return {
            **{
                name: F.expr(f"nvl({name}, 0) + nvl(ahead.{name}, 0)")
                for name in self.sums
            },
            **{name: F.least(name, f"ahead.{name}") for name in self.minima},
            "hops": F.expr("greatest(hops, lead + ahead.hops)"),
        }


def aggregate_reachable(
    origins: DataFrame,
    edges: DataFrame,
    values: DataFrame,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
) -> DataFrame:
    """Aggregate over each distinct ``(tenant, path)`` in ``origins`` and all paths it reaches.

    Returns ``n_paths``, ``hops`` (the shortest distance to the farthest path), and the ``sums`` and
    ``minima`` of the columns in ``values``, which must have at most one row per path.
    """
    spec = AggregateSpec(["n_paths", *sums], minima)
    members = _assign_heads(origins, edges)
    member_values = equi_join(members, values, FILE_KEY, "left").withColumn(
        "n_paths", F.lit(1)
    )
    by_head = member_values.groupBy("tenant", F.col("head").alias("path"))
    heads, head_edges = run_concurrently(
        edges.sparkSession,
        lambda: stage(by_head.agg(*spec.of_group("max(depth)"))),
        lambda: stage(_build_head_edges(members, edges)),
    )
    with_successors = stage(
        heads.join(_summarize_successors(head_edges), FILE_KEY, "left").fillna(
            0, "lead"
        )
    )
    jump_updates = {
        "lead": F.expr("lead + ahead.lead"),
        "frontier": F.col("ahead.frontier"),
    }
    contracted = _merge_by_pointer_jumping(
        with_successors, spec.with_ahead() | jump_updates
    )

    representatives = (
        with_successors.dropna(subset="frontier")
        .groupBy(FRONTIER_KEY)
        .agg(F.min("path").alias("path"))
    )
    first_hops = equi_join(representatives, head_edges, FILE_KEY).selectExpr(
        *FRONTIER_KEY, "out_path", "length"
    )
    visits = _find_shortest_distances(first_hops, head_edges)

    # A head reachable from its own frontier would be double-counted, so it gets its own search.
    acyclic = equi_join(contracted, visits, VISIT_KEY, "left_anti").select(FILE_KEY)
    cyclic, metrics = stage_with_metrics(
        heads.select(FILE_KEY).join(acyclic, FILE_KEY, "left_anti"), n=F.count("*")
    )
    if metrics["n"]:
        singleton_frontiers = cyclic.select(
            *FILE_KEY, F.sha2("path", 256).alias("frontier"), F.lit(0).alias("lead")
        )
        other_heads = with_successors.join(cyclic, FILE_KEY, "left_anti")
        updated_heads = other_heads.unionByName(
            singleton_frontiers, allowMissingColumns=True
        )
        contracted, cyclic_visits = run_concurrently(
            edges.sparkSession,
            lambda: _merge_by_pointer_jumping(
                updated_heads, spec.with_ahead() | jump_updates
            ),
            lambda: _find_shortest_distances(
                singleton_frontiers.select(*VISIT_KEY, "lead"), head_edges
            ),
        )
        visits = visits.union(cyclic_visits)

    by_frontier = equi_join(visits, heads, FILE_KEY).groupBy(FRONTIER_KEY)
    frontier_totals = by_frontier.agg(
        F.struct(*spec.of_group("max(distance + hops)")).alias("ahead")
    )
    joined = equi_join(
        contracted.join(origins, FILE_KEY, "left_semi"),
        frontier_totals,
        FRONTIER_KEY,
        "left",
    )
    return joined.withColumns(spec.with_ahead()).select(*FILE_KEY, *spec.names)


def _assign_heads(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each path its ``head`` and its ``depth`` below that head."""
    # Each origin adds 2 to its in-degree, which forces it to be a head.
    endpoints = F.expr(
        "stack(2, out_path, in_path, 1, in_path, NULL, 0) AS (path, parent, n_in)"
    )
    parents = (
        edges.select("tenant", endpoints)
        .union(origins.selectExpr(*FILE_KEY, "NULL", "2"))
        .groupBy(FILE_KEY)
        .agg(F.expr("if(sum(n_in) = 1, min(parent), NULL) AS next"))
        .selectExpr(
            "*",
            "if(next IS NULL, path, NULL) AS head",
            "int(next IS NOT NULL) AS depth",
        )
    )
    return _merge_by_pointer_jumping(
        parents, {"head": F.col("ahead.head"), "depth": F.expr("depth + ahead.depth")}
    )


def _build_head_edges(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Build edges from each head (``path``) to its immediate successor heads (``out_path``)."""
    heads = members.filter("depth = 0").selectExpr("tenant", "path AS out_path")
    in_edges = equi_join(edges, heads, OUTPUT_KEY).withColumnRenamed("in_path", "path")
    return (
        equi_join(in_edges, members, FILE_KEY)
        .filter("head != out_path")
        .groupBy("tenant", F.col("head").alias("path"), "out_path")
        .agg(F.expr("min(depth) + 1 AS length"))
    )


def _summarize_successors(head_edges: DataFrame) -> DataFrame:
    """Return each head's sole successor as ``next``, or a hash of its frontier if it has several."""
    hash_parts = (
        f"hex(bit_xor(xxhash64({salt}, out_path, length)))" for salt in (0, 1)
    )
    return head_edges.groupBy(FILE_KEY).agg(
        F.expr("if(count(*) = 1, min(out_path), NULL) AS next"),
        F.expr("if(count(*) = 1, min(length), 0) AS lead"),
        F.expr(
            f"if(count(*) > 1, concat_ws('-', {', '.join(hash_parts)}), NULL) AS frontier"
        ),
    )


def _merge_by_pointer_jumping(
    nodes: DataFrame, merge_exprs: Mapping[str, Column]
) -> DataFrame:
    """Merge each row with the row at its ``next`` path, exposed as ``ahead``, until ``next`` is null.

    Every pass doubles the distance covered. Rows whose pointer chain never terminates are dropped.
    """
    resolved, prev_n_open = [], None
    while True:
        nodes, metrics = stage_with_metrics(nodes, n_open=F.count("next"))
        all_nodes = reduce(DataFrame.union, resolved, nodes)
        resolved.append(nodes.filter("next IS NULL"))
        if metrics["n_open"] in (0, prev_n_open):
            return reduce(DataFrame.union, resolved).drop("next")
        targets = all_nodes.select(
            "tenant", F.col("path").alias("next"), F.struct("*").alias("ahead")
        )
        joined = equi_join(nodes, targets, ["tenant", "next"])
        nodes = joined.withColumns({**merge_exprs, "next": F.col("ahead.next")}).drop(
            "ahead"
        )
        prev_n_open = metrics["n_open"]


def _find_shortest_distances(
    start_nodes: DataFrame, head_edges: DataFrame
) -> DataFrame:
    """Compute the shortest ``distance`` from each frontier to every head it reaches."""
    min_distance = F.min("distance").alias("distance")
    results = []
    updates = start_nodes.toDF(*VISIT_KEY, "distance")
    while True:
        updates, metrics = stage_with_metrics(updates, n=F.count("*"))
        results.append(updates)
        visited = reduce(DataFrame.union, results)
        if not metrics["n"]:
            return visited.groupBy(VISIT_KEY).agg(min_distance)
        expanded = equi_join(updates, head_edges, FILE_KEY)
        candidates = expanded.selectExpr(
            *FRONTIER_KEY, "out_path", "distance + length", "NULL"
        )
        active_searches = visited.join(
            updates.select(FRONTIER_KEY).distinct(), FRONTIER_KEY, "left_semi"
        )
        updates = (
            active_searches.withColumn("before", F.col("distance"))
            .union(candidates)
            .groupBy(VISIT_KEY)
            .agg(min_distance, F.min("before").alias("before"))
            .filter("distance IS DISTINCT FROM before")
            .drop("before")
        )
