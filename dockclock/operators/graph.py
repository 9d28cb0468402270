"""Join-based reachability, connected components and cycle detection on file graphs.

A graph is a DataFrame of edges ``(tenant, in_path, out_path)``; edges never cross tenants. Every
algorithm runs to convergence, regardless of chain length. Each pass covers a few hops, stages its
intermediate result and carries only unfinished work into the next pass.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.keys import FILE_KEY, INPUT_KEY, EDGE_KEY, OUTPUT_KEY
from dockclock.operators.skew import equi_join
from dockclock.session import run_concurrently
from dockclock.sources.scratch import stage, stage_with_metrics

VISIT_KEY = ["tenant", "origin", "path"]

# Up to this many rows, computing a hop is cheaper than materializing its result.
SMALL_GRAPH_ROWS = 5_000
SHORT_STRIDE, LONG_STRIDE = 2, 9
# A traversal keeps every hop's rows, so its query plan grows quadratically with the stride.
MAX_SEARCH_HOPS_PER_PASS = 4
LABEL_HOPS_PER_PASS = 3


def choose_hops_per_pass(n_remaining: float, completed_hops: int) -> int:
    """Choose the next hop count: low while pruning finished rows pays off, high once few remain."""
    return (
        LONG_STRIDE
        if n_remaining <= SMALL_GRAPH_ROWS
        else min(completed_hops, LONG_STRIDE)
    )


def build_step_edges(steps: DataFrame) -> DataFrame:
    """Return the distinct edges of steps that logged both an input and an output."""
    return steps.select(EDGE_KEY).dropna().distinct()


def reverse_edges(links: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return links.selectExpr("tenant", "out_path AS in_path", "in_path AS out_path")


def traverse_from_origins(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Traverse the graph breadth-first from all origins at once. The graph must be acyclic.

    ``start_nodes`` holds ``(tenant, origin, path)``, the starting paths of each origin. The result
    has one row per origin, reachable path and distinct number of ``hops`` to that path.
    """
    out_edges = (
        links.select(EDGE_KEY)
        .filter("out_path IS NOT NULL")
        .withColumnRenamed("in_path", "path")
    )
    frontier = start_nodes.select(VISIT_KEY).filter("path IS NOT NULL").distinct()
    results = []
    levels = [frontier.withColumn("hops", F.lit(0))]
    hops = 0
    stride = SHORT_STRIDE
    while True:
        for _ in range(stride):
            hops += 1
            expanded = equi_join(frontier, out_edges, FILE_KEY)
            frontier = expanded.selectExpr(
                "tenant", "origin", "out_path AS path"
            ).distinct()
            levels.append(frontier.withColumn("hops", F.lit(hops)))
        visits = reduce(DataFrame.union, levels)
        visits, metrics = stage_with_metrics(
            visits, n_left=F.expr(f"count_if(hops = {hops})")
        )
        results.append(visits)
        if not metrics["n_left"]:
            return reduce(DataFrame.union, results)
        frontier = visits.filter(f"hops = {hops}").drop("hops")
        levels = []
        stride = MAX_SEARCH_HOPS_PER_PASS


def connected_components(links: DataFrame) -> DataFrame:
    """Label each path with its weakly connected ``component`` and an ``is_source`` flag.

    Every output is first merged into one of its inputs, which resolves copies and unpacked archives.
    The rest uses randomized contraction (Bögeholz, Brand and Todor, 2020): each group merges into
    the nearby group with the smallest hash, shrinking any graph by a constant factor per pass.
    """
    endpoints = F.expr("stack(2, out_path, in_path, in_path, NULL) AS (path, input)")
    labels = (
        links.select("tenant", endpoints)
        .groupBy(FILE_KEY)
        .agg(F.min("input").alias("input"))
        .selectExpr(
            *FILE_KEY, "coalesce(input, path) AS label", "input IS NULL AS is_source"
        )
    )
    label_history = []
    while True:
        label_history.append(stage(labels))
        cross_group_edges = (
            _with_endpoint_labels(links, label_history[-1])
            .filter("in_label != out_label")
            .selectExpr(
                "tenant", "least(in_label, out_label)", "greatest(in_label, out_label)"
            )
        )
        links, n_edges = _stage_edges(cross_group_edges.toDF(*EDGE_KEY).distinct())
        if n_edges == 0:
            return reduce(_resolve_labels, reversed(label_history)).withColumnRenamed(
                "label", "component"
            )
        rank = F.xxhash64("label", F.lit(len(label_history)))
        labels = _propagate_labels(
            _init_labels(links), links.union(reverse_edges(links)), rank
        )


def _resolve_labels(final: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map an earlier pass's labels to their final labels after all later merges."""
    label_mapping = final.selectExpr("tenant", "path AS label", "label AS final_label")
    joined = equi_join(earlier, label_mapping, ["tenant", "label"], "left")
    return joined.withColumn("label", F.coalesce("final_label", "label")).drop(
        "final_label"
    )


def find_cycle_components(links: DataFrame) -> DataFrame:
    """Label every path on a cycle with its strongly connected ``component``.

    Self-loops are ignored, and the result may include a few singleton components.

    Mutually reachable paths share the same minimum-hash ancestor and descendant. When those two are
    the same file, that file's component is complete. Edges whose endpoints differ on either label
    cannot be on a cycle, so they are removed and the remaining graph is searched again.
    """
    components = [
        links.selectExpr("tenant", "in_path AS path", "in_path AS component").filter(
            "false"
        )
    ]
    links = links.filter("in_path != out_path")
    while (links := _trim_acyclic_edges(links)) is not None:
        searches = (
            partial(_label_by_min_ancestor, graph)
            for graph in (links, reverse_edges(links))
        )
        ancestors, descendants = run_concurrently(links.sparkSession, *searches)
        paths = ancestors.toDF(*FILE_KEY, "above").join(
            descendants.toDF(*FILE_KEY, "below"), FILE_KEY
        )
        components.append(paths.filter("above = below").selectExpr(*FILE_KEY, "above"))
        unresolved = paths.filter("above != below").withColumn(
            "label", F.struct("above", "below")
        )
        same_label_edges = _with_endpoint_labels(links, unresolved).filter(
            "in_label = out_label"
        )
        links, n_edges = _stage_edges(same_label_edges)
        if n_edges == 0:
            break
    return reduce(DataFrame.union, components)


def _trim_acyclic_edges(links: DataFrame) -> DataFrame | None:
    """Trim edges from both ends of chains while that halves a large graph; return None if empty."""
    n_edges, hops = math.inf, SHORT_STRIDE
    for _ in ("beginnings", "ends"):
        while n_edges:
            prev_n_edges = n_edges
            stride = choose_hops_per_pass(n_edges, hops)
            links, n_edges = _stage_edges(
                _filter_edges_with_predecessors(links, stride)
            )
            hops += stride
            if n_edges * 2 > prev_n_edges or stride == LONG_STRIDE:
                break
        links = reverse_edges(links)
    return links if n_edges else None


def _filter_edges_with_predecessors(links: DataFrame, hops: int) -> DataFrame:
    """Keep the edges that are preceded by a walk of ``hops`` edges."""
    reached = links
    for _ in range(hops):
        outputs = reached.selectExpr("tenant", "out_path AS in_path").distinct()
        reached = equi_join(outputs, links, INPUT_KEY)
    return reached


def _label_by_min_ancestor(links: DataFrame) -> DataFrame:
    """Label each path with the minimum-hash path among itself and its ancestors.

    A label is an ancestor, so it also serves as a shortcut edge. This makes the number of passes
    logarithmic in the chain length.
    """
    rank = F.struct(F.xxhash64("label"), "label")
    labels = stage(_propagate_labels(_init_labels(links), links, rank))
    while True:
        shortcuts = labels.selectExpr("tenant", "label", "path")
        updated = _propagate_labels(labels, links.union(shortcuts), rank)
        with_previous = updated.join(
            labels.withColumnRenamed("label", "previous"), FILE_KEY
        )
        staged, metrics = stage_with_metrics(
            with_previous, changed=F.expr("count_if(label != previous)")
        )
        labels = staged.drop("previous")
        if metrics["changed"] == 0:
            return labels


def _init_labels(links: DataFrame) -> DataFrame:
    paths = links.selectExpr("tenant", "explode(array(in_path, out_path)) AS path")
    return paths.distinct().withColumn("label", F.col("path"))


def _propagate_labels(labels: DataFrame, links: DataFrame, rank: Column) -> DataFrame:
    """Propagate labels a few hops along the edges, keeping the minimum-rank label for each path."""
    edges = links.union(labels.select("tenant", "path", "path")).toDF(
        *FILE_KEY, "target"
    )
    target = F.col("target").alias("path")
    min_label = F.min_by("label", rank).alias("label")
    for _ in range(LABEL_HOPS_PER_PASS):
        labels = (
            equi_join(labels, edges, FILE_KEY).groupBy("tenant", target).agg(min_label)
        )
    return labels


def _with_endpoint_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    input_labels = labels.selectExpr("tenant", "path AS in_path", "label AS in_label")
    output_labels = labels.selectExpr(
        "tenant", "path AS out_path", "label AS out_label"
    )
    return equi_join(
        equi_join(links, input_labels, INPUT_KEY), output_labels, OUTPUT_KEY
    )


def _stage_edges(links: DataFrame) -> tuple[DataFrame, int]:
    staged, metrics = stage_with_metrics(links.select(EDGE_KEY), n=F.count("*"))
    return staged, metrics["n"]
