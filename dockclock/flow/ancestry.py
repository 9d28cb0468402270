"""File lineage graph queries. Unlike the fact build, these tolerate cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.functions.clock import count_hour_boundaries
from dockclock.functions.paths import strip_correction_markers
from dockclock.keys import FILE_KEY
from dockclock.operators import graph
from dockclock.operators.reach import aggregate_reachable
from dockclock.operators.skew import equi_join
from dockclock.operators.staging import with_step_paths
from dockclock.session import run_concurrently
from dockclock.sources.scratch import stage


def find_lineage_cycles(steps: DataFrame) -> DataFrame:
    """Return every path that is part of a cycle, with the cycle's id and size."""
    edges = stage(graph.build_step_edges(steps))
    self_loops = edges.filter("in_path = out_path").selectExpr(
        "tenant", "in_path AS path", "true AS self_link"
    )
    cycles = _label_components(graph.find_cycle_components(edges), "loop_id").filter(
        "n_paths > 1"
    )
    return cycles.join(self_loops, FILE_KEY, "full").selectExpr(
        *FILE_KEY,
        "coalesce(loop_id, path) AS loop_id",
        "coalesce(n_paths, 1) AS n_paths",
        "coalesce(self_link, false) AS self_link",
    )


def find_lineage_components(
    step_log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label each linked path with its connected component, using steps of any type or date."""
    edges = stage(graph.build_step_edges(with_step_paths(step_log, rules)))
    return _label_components(
        graph.connected_components(edges), "family_id", "is_source"
    )


def _label_components(
    members: DataFrame, id_column: str, *extra_cols: str
) -> DataFrame:
    """Label components by minimum path. Uses a join, as a component may be too large to window."""
    join_key = ["tenant", "component"]
    labels = members.groupBy(*join_key).agg(
        F.min("path").alias(id_column), F.count("*").alias("n_paths")
    )
    return equi_join(members, labels, join_key).select(
        *FILE_KEY, id_column, "n_paths", *extra_cols
    )


def downstream_impact(
    steps: DataFrame, loads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count downstream files and loaded records per source file (one that no step wrote)."""
    edges = stage(graph.build_step_edges(steps))
    loaded = loads.groupBy(
        "tenant", strip_correction_markers("path", rules).alias("path")
    ).agg(F.sum("records_written").alias("total_records"), F.lit(1).alias("n_loaded"))
    inputs, outputs = (
        edges.select("tenant", c).toDF(*FILE_KEY) for c in ("in_path", "out_path")
    )
    sources = stage(
        equi_join(inputs.distinct(), outputs.distinct(), FILE_KEY, "left_anti")
    )
    derived = equi_join(loaded, sources, FILE_KEY, "left_anti")
    return aggregate_reachable(
        sources, edges, derived, ["n_loaded", "total_records"]
    ).selectExpr(
        "tenant",
        "path AS source_path",
        "n_paths - 1 AS n_descendants",
        "hops AS max_hops",
        "n_loaded",
        "total_records",
    )


def end_to_end_turnaround(
    loads: DataFrame,
    steps: DataFrame,
    inventory: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each loaded path's turnaround from the earliest arrival of it or any ancestor."""
    files, edges = run_concurrently(
        loads.sparkSession,
        lambda: stage(loads.groupBy(FILE_KEY).agg(F.min("load_end").alias("load_end"))),
        lambda: stage(graph.reverse_edges(graph.build_step_edges(steps))),
    )
    # A corrected file starts from a synthetic node with edges to both the file and its original.
    # Real paths are lowercase, so the uppercase prefix cannot collide with them.
    is_corrected = F.col("path") != strip_correction_markers("path", rules)
    start = F.when(is_corrected, F.concat(F.lit("CORRECTED "), "path")).otherwise(
        F.col("path")
    )
    targets = F.explode(F.array("path", strip_correction_markers("path", rules)))
    edges = edges.union(files.filter(is_corrected).select("tenant", start, targets))
    files = files.withColumn("start", start)
    arrivals = inventory.groupBy(FILE_KEY).agg(
        F.expr("struct(min(landed_at) AS time, path) AS first")
    )
    start_nodes = files.selectExpr("tenant", "start AS path")
    origins = aggregate_reachable(start_nodes, edges, arrivals, minima=["first"])
    return files.join(
        origins.withColumnRenamed("path", "start"), ["tenant", "start"]
    ).select(
        *FILE_KEY,
        "load_end",
        (F.col("n_paths") - is_corrected.cast("int")).alias("n_origins"),
        F.col("first.path").alias("first_path"),
        F.col("first.time").alias("first_landed_at"),
        count_hour_boundaries("first.time", "load_end").alias("turnaround_hours"),
    )
