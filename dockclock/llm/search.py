"""Exact maximum inner product search, implemented as a Voronoi kNN join (Lu et al., 2012).

Adding one dimension reduces the problem to nearest-neighbour search (Bachrach et al., 2014).
Queries and data are then partitioned into the Voronoi cells of a few pivots. Per-cell statistics
bound the distance from a pivot to the matches of its queries. Neighbouring cells are grouped, each
data row is replicated only to groups where it could match, and each group is searched in tiles.

Distances are used only to route rows. The scores themselves are exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockclock.llm.arrays import to_list_array
from dockclock.llm.frames import TILE_KEY, bounded_sample, in_tiles, apply_per_tile
from dockclock.llm.vectors import (
    as_matrix,
    is_finite,
    kmeans,
    find_nearest_centroids,
    row_blocks,
    squared_distances,
    l2_normalize,
)
from dockclock.sources.scratch import stage, stage_with_metrics

HITS_SCHEMA = "query_id long, match_id long, score long"
INTEGER_ARRAY_TYPES = (
    "array<tinyint>",
    "array<smallint>",
    "array<int>",
    "array<bigint>",
)
SAMPLE_ROWS_PER_PIVOT = 32
# Well above the rounding error of a distance between points in the unit ball.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class InnerProductTransform:
    """Maps vectors to a space where points closer to a query have larger inner products with it."""

    width: int
    longest: float

    def points(self, vectors: pa.Array, is_query: np.ndarray | bool) -> np.ndarray:
        matrix = as_matrix(vectors, self.width + 1)
        data = matrix / self.longest
        data[:, -1] = np.sqrt(np.maximum(1 - np.square(data).sum(1), 0))
        return np.where(np.reshape(is_query, (-1, 1)), l2_normalize(matrix), data)


@dataclass(frozen=True)
class PivotIndex:
    """The pivot, search radius (``reach``) and group id (``group``) of each Voronoi cell."""

    space: InnerProductTransform
    pivots: np.ndarray
    reach: np.ndarray
    group: np.ndarray

    def needed(
        self, points: np.ndarray, cells: list[int] | slice = slice(None)
    ) -> np.ndarray:
        """Return a mask of which data points are within each cell's search radius."""
        return squared_distances(points, self.pivots[cells]) <= np.square(
            self.reach[cells]
        )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 20,
    *,
    n_pivots: int = 256,
    group_queries: int = 1024,
    tile_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``match_id``, ``score``.

    Vectors and ids are integers, and a query never matches its own id. Ties go to the smaller id,
    and all candidates are returned if there are fewer than ``k``. Pivots are fitted on a sample of
    at most 32 rows per pivot and never affect the result.

    Rows are skipped if their id, vector or any component is null, or if the norm is large enough
    (2**31 or more) that a score could overflow. Short vectors are zero-padded. Each side is
    deduplicated by id, keeping the greatest vector. Other columns are ignored, and the result is
    empty if either side is empty.
    """
    if min(k, n_pivots, group_queries, tile_rows) < 1:
        raise ValueError("k and all sizes must be at least 1")
    rows, metrics = stage_with_metrics(
        _prepare_vectors(queries, id_col, vector_col, True).union(
            _prepare_vectors(data, id_col, vector_col, False)
        ),
        n=F.count("*"),
        n_queries=F.count_if("is_probe"),
        width=F.max(F.size("vector")),
        square=F.max("square"),
    )
    if not 0 < metrics["n_queries"] < metrics["n"]:
        return _select_top_k(
            rows.limit(0).selectExpr("id AS query_id", "id AS match_id", "id AS score"),
            k,
        )

    transform = InnerProductTransform(
        metrics["width"], math.sqrt(metrics["square"]) or 1.0
    )
    sample_limit = n_pivots * SAMPLE_ROWS_PER_PIVOT
    sample = (
        bounded_sample(rows, sample_limit / metrics["n"], sample_limit)
        .toArrow()
        .sort_by("ticket")
    )
    pivots = kmeans(
        transform.points(sample["vector"], sample["is_probe"].to_numpy()), n_pivots
    )
    cells, rows_with_cell = _build_pivot_index(
        rows.drop("square"), transform, pivots, k, group_queries
    )

    @F.arrow_udf("array<int>")
    def route_to_groups(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for vectors, is_query, cell in batches:
            for block in row_blocks(len(vectors), len(pivots)):
                yield _assign_groups(
                    cells,
                    vectors[block],
                    np.array(is_query[block]),
                    cell[block].to_numpy(),
                )

    routed = stage(
        rows_with_cell.withColumn(
            "groups", route_to_groups("vector", "is_probe", "cell")
        )
    )
    replicated = routed.selectExpr(
        "explode(groups) AS group", "is_probe", "id", "vector", "cell"
    )
    tiles = in_tiles(replicated, ["group"], "id", tile_rows)
    return _select_top_k(
        apply_per_tile(
            tiles,
            ["group", *TILE_KEY],
            partial(_search_tile, cells=cells, k=k),
            HITS_SCHEMA,
        ),
        k,
    )


def _prepare_vectors(
    rows: DataFrame, id_col: str, vector_col: str, is_query: bool
) -> DataFrame:
    if rows.select(vector_col).dtypes[0][1] not in INTEGER_ARRAY_TYPES:
        raise TypeError(f"{vector_col} must be an array of integers")
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        rows.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<long>"))
        .toDF("id", "vector")
        .filter(
            F.col("id").isNotNull() & is_finite("vector") & (squared_norm < 2.0**62)
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumns({"is_probe": F.lit(is_query), "square": squared_norm})
    )


def _build_pivot_index(
    rows: DataFrame,
    transform: InnerProductTransform,
    pivots: np.ndarray,
    k: int,
    group_queries: int,
) -> tuple[PivotIndex, DataFrame]:
    """Return the pivot index and the input rows with their assigned ``cell``.

    Search radii are computed from at most ``k + 2`` summary rows per cell. If ``k + 1`` data points
    lie within ``d`` of a pivot and its queries within ``r``, each query has ``k`` rows with other
    ids within ``r + d``. Its top matches are therefore within ``2r + d`` of the pivot.
    """

    @F.arrow_udf("cell long, distance double")
    def assign_cell(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        points = transform.points(vectors, np.array(is_query))
        cell = find_nearest_centroids(points, pivots)
        distance = np.linalg.norm(points - pivots[cell], axis=1)
        return pa.record_batch({"cell": cell, "distance": distance}).to_struct_array()

    assigned = rows.withColumn("place", assign_cell("vector", "is_probe"))
    rows_with_cell = stage(assigned.select(*rows.columns, "place.*"))
    queries_by_cell = rows_with_cell.filter("is_probe").groupBy("cell")
    query_stats = queries_by_cell.agg(
        F.count("*").alias("n"), F.max("distance").alias("radius")
    ).toArrow()
    nearest_to_pivot = (
        rows_with_cell.filter("NOT is_probe")
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
        )
        .filter(F.col("rank") <= k + 1)
        .select("cell", "distance")
        .toArrow()
    )
    data_cell, data_distance = (
        column.to_numpy() for column in nearest_to_pivot.columns
    )
    search_radii = np.zeros(len(pivots))
    n_queries = np.zeros(len(pivots), np.int64)
    for cell, n, query_radius in zip(*query_stats.to_pydict().values(), strict=True):
        bounds = (
            np.linalg.norm(pivots - pivots[cell], axis=1)[data_cell] + data_distance
        )
        knn_bound = np.partition(bounds, k)[k] if len(bounds) > k else math.inf
        search_radii[cell], n_queries[cell] = (
            2 * query_radius + knn_bound + TOLERANCE,
            n,
        )
    group_ids = _group_neighbouring_cells(pivots, n_queries, group_queries)
    return PivotIndex(transform, pivots, search_radii, group_ids), rows_with_cell.drop(
        "distance"
    )


def _group_neighbouring_cells(
    pivots: np.ndarray, n_queries: np.ndarray, group_queries: int
) -> np.ndarray:
    """Return a group id for each cell.

    Each group greedily takes the unassigned cells nearest to its seed cell until it has at least
    ``group_queries`` queries.
    """
    group_ids = np.full(len(pivots), -1, np.int32)
    while len(unassigned := np.flatnonzero(group_ids < 0)):
        unassigned = unassigned[
            np.argsort(
                squared_distances(pivots[unassigned[:1]], pivots[unassigned])[0],
                kind="stable",
            )
        ]
        n_preceding_queries = np.cumsum(n_queries[unassigned]) - n_queries[unassigned]
        group_ids[unassigned[n_preceding_queries < group_queries]] = group_ids.max() + 1
    return group_ids


def _assign_groups(
    cells: PivotIndex, vectors: pa.Array, is_query: np.ndarray, cell: np.ndarray
) -> pa.Array:
    """Assign each query to its cell's group and each data row to every group it could match in."""
    cell_mask = cells.needed(cells.space.points(vectors, False))
    cell_mask[is_query] = cell[is_query, None] == np.arange(len(cells.pivots))
    row_idx, cell_idx = np.nonzero(cell_mask)
    group_mask = np.zeros((len(vectors), cells.group.max() + 1), bool)
    group_mask[row_idx, cells.group[cell_idx]] = True
    return to_list_array(np.nonzero(group_mask)[1].astype(np.int32), group_mask.sum(1))


def _search_tile(
    queries: pa.Table, data: pa.Table, cells: PivotIndex, k: int
) -> pa.Table:
    """Return each query's top ``k + 1`` matches in a tile; the extra one allows for a self-match."""
    data, transform = data.sort_by("id"), cells.space
    # Doubles are fastest to multiply and represent integers exactly up to 2**53.
    dtype = float if transform.longest**2 < 2**52 else np.int64
    query_matrix, data_matrix = (
        as_matrix(table["vector"], transform.width, dtype) for table in (queries, data)
    )
    query_ids, data_ids, query_cells = (
        c.to_numpy() for c in (queries["id"], data["id"], queries["cell"])
    )
    points = transform.points(data["vector"], False)
    hits = [np.empty((3, 0), np.int64)]
    for cell in np.unique(query_cells):
        candidate_idx = np.flatnonzero(cells.needed(points, [cell]))
        query_idx = np.flatnonzero(query_cells == cell)
        candidates = data_matrix[candidate_idx].T
        for block in row_blocks(len(query_idx), len(candidate_idx)):
            scores = query_matrix[query_idx[block]] @ candidates
            row, column = np.nonzero(_top_n_mask(scores, k + 1))
            top_scores = scores[row, column].astype(np.int64)
            hits.append(
                np.stack(
                    [
                        query_ids[query_idx[block]][row],
                        data_ids[candidate_idx[column]],
                        top_scores,
                    ]
                )
            )
    return pa.table(list(np.hstack(hits)), names=["query_id", "match_id", "score"])


def _top_n_mask(scores: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the ``n`` largest scores in each row, breaking ties by lowest index."""
    if scores.shape[1] <= n:
        return np.ones(scores.shape, bool)
    cutoff = np.partition(scores, -n, axis=1)[:, [-n]]
    above_cutoff = scores > cutoff
    at_cutoff = scores == cutoff
    return above_cutoff | at_cutoff & (
        np.cumsum(at_cutoff, 1, np.int32) <= n - above_cutoff.sum(1, keepdims=True)
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    ranked = hits.filter("query_id != match_id").withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "match_id", "score"
    )
