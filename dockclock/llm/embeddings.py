"""Near-duplicate detection for embeddings using an inverted index with product quantisation.

Identical vectors are deduplicated first. Each distinct vector is assigned to one inverted list and
probes a few. Within a list, lookup tables give its distance to every entry's PQ code. An entry is
pruned only if that distance minus the entry's quantisation error exceeds the threshold, so
quantisation causes no false negatives. The remaining candidates are verified by exact cosine
similarity.

Long lists are split into tiles. Each tile returns link counts and a spanning forest rather than
all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.llm.arrays import to_list_array
from dockclock.llm.components import UnionFind, find_component_roots
from dockclock.llm.frames import (
    TILE_KEY,
    salted_lookup_join,
    bounded_sample,
    in_tiles,
    apply_per_tile,
)
from dockclock.llm.quantisation import CODES_PER_SUBSPACE, TOLERANCE, InvertedIndex
from dockclock.llm.vectors import as_matrix, is_finite, row_blocks, l2_normalize
from dockclock.operators.skew import equi_join
from dockclock.sources.scratch import stage

INDEXED_VECTOR_SCHEMA = "home long, codes array<short>, error float, probed array<long>"
TILE_EDGES_SCHEMA = "node long, root long, n_links long"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    *,
    recall: float = 0.999,
    list_rows: int = 256,
    n_subspaces: int = 8,
    sample_rows: int = 16_384,
    tile_rows: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> DataFrame:
    """Cluster near-duplicate vectors, adding ``n_links``, ``component_id`` and a ``kept`` flag.

    Two vectors are linked if their labels (when used) match and their double-precision cosine
    similarity is at least ``min_cosine``. The component id is the smallest integer id in the
    connected component, and the vector with that id is kept. The index is fitted on at most
    ``sample_rows`` vectors, targeting about ``list_rows`` vectors per list and label. It probes
    enough lists to reach ``recall`` for pairs exactly at the threshold, with higher recall for
    closer pairs; a value of 1 probes all lists.

    A row has no links if its id, label or vector is null, or if the vector is zero, empty or has a
    null or non-finite element. Short vectors are zero-padded. Duplicate rows link to each other
    and are kept or dropped together. Empty input gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError("min_cosine and recall must be above 0 and at most 1")
    vector_id = F.col(id_col).cast("long")
    vector = F.col(vector_col)
    label = F.col(label_col) if label_col else F.lit(0)
    is_valid = vector_id.isNotNull() & label.isNotNull() & is_finite(vector)
    is_valid &= F.exists(vector, lambda x: x != 0)
    hashes = (
        F.xxhash64(F.lit(field), label, vector).alias(field)
        for field in ("high", "low")
    )
    digest = F.when(is_valid, F.struct(*hashes))

    distinct_vectors = stage(
        vectors.select(digest, label, vector, vector_id)
        .toDF("digest", "label", "vector", "id")
        .filter("digest IS NOT NULL")
        .groupBy("digest", "label", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    label_stats = distinct_vectors.groupBy("label").agg(
        F.expr("count(*) AS n"), F.expr("max(size(vector)) w")
    )
    n_distinct, max_label_count, width = label_stats.agg(
        F.sum("n"), F.max("n"), F.max("w")
    ).first()
    tile_edges = distinct_vectors.limit(0).selectExpr(
        "node", "node AS root", "copies AS n_links"
    )
    if n_distinct:
        fraction = 2 * sample_rows / n_distinct
        sample_df = bounded_sample(
            distinct_vectors.select("id", "vector"), fraction, sample_rows
        )
        sample = l2_normalize(
            as_matrix(sample_df.toArrow().sort_by("ticket")["vector"], width)
        )
        n_lists = math.ceil(max_label_count / list_rows)
        index = InvertedIndex.fit(sample, n_lists, n_subspaces, min_cosine, recall)
        tile_edges = stage(
            _search_inverted_lists(
                distinct_vectors, index, width, min_cosine, tile_rows
            )
        )

    def build_outputs(match: Column) -> dict[str, Column]:
        component_id = F.coalesce(match["component_id"], vector_id)
        return {
            "n_links": F.coalesce(match["n_links"], F.lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(vector_id),
        }

    return salted_lookup_join(
        vectors,
        _assign_components(distinct_vectors, tile_edges),
        {"digest": digest},
        id_col,
        build_outputs,
    )


def _search_inverted_lists(
    distinct_vectors: DataFrame,
    index: InvertedIndex,
    width: int,
    min_cosine: float,
    tile_rows: int,
) -> DataFrame:
    @F.arrow_udf(INDEXED_VECTOR_SCHEMA)
    def index_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for block in row_blocks(len(vectors), width + sum(index.shape)):
                points = l2_normalize(as_matrix(vectors[block], width)).astype(
                    np.float32
                )
                list_ids, codes, error = index.file(points)
                codes = to_list_array(
                    codes.ravel().astype(np.int16), np.full(*codes.shape)
                )
                columns = [list_ids, codes, error, to_list_array(*index.probes(points))]
                yield pa.StructArray.from_arrays(
                    columns, ["home", "codes", "error", "probed"]
                )

    common_cols = ["label", "node", "copies", "vector"]
    indexed = stage(
        distinct_vectors.withColumn("filed", index_udf("vector")).select(
            *common_cols, "filed.*"
        )
    )
    entries = indexed.selectExpr("*", "home AS list", "false AS is_probe")
    probes = indexed.selectExpr(
        *common_cols, "home", "explode(probed) AS list", "true AS is_probe"
    )
    records = entries.unionByName(probes, allowMissingColumns=True)
    tiles = in_tiles(records, ["label", "list"], "node", tile_rows)
    find_edges = partial(
        _find_tile_edges, index=index, width=width, min_cosine=min_cosine
    )
    return apply_per_tile(
        tiles, ["label", "list", *TILE_KEY], find_edges, TILE_EDGES_SCHEMA
    )


def _find_tile_edges(
    probes: pa.Table,
    entries: pa.Table,
    index: InvertedIndex,
    width: int,
    min_cosine: float,
) -> pa.Table:
    """Return the tile-local component root and link count of each node with a link in this tile."""
    records = pa.concat_tables([entries, probes])
    node, copies, list_idx = (
        records[name].to_numpy() for name in ("node", "copies", "home")
    )
    points = l2_normalize(as_matrix(records["vector"], width))
    codes = as_matrix(entries["codes"], len(index.residual.codebooks), np.intp)
    max_sq_dist = (
        np.square(math.sqrt(2 - 2 * min_cosine) + entries["error"].to_numpy())
        + TOLERANCE
    )
    list_ids, list_idx = np.unique(list_idx, return_inverse=True)
    probed = pc.list_flatten(entries["probed"]).to_numpy()
    probing_entry = np.repeat(
        np.arange(len(entries)), pc.list_value_length(entries["probed"])
    )
    probe_mask = np.zeros((len(entries), len(list_ids)), bool)
    in_tile = np.isin(probed, list_ids)
    probe_mask[probing_entry[in_tile], np.searchsorted(list_ids, probed[in_tile])] = (
        True
    )

    forest = UnionFind(node)
    n_links = np.zeros(len(records), np.int64)
    for block in row_blocks(
        len(probes), len(entries) + CODES_PER_SUBSPACE * codes.shape[1]
    ):
        probe_rows = np.arange(block.start, block.stop) + len(entries)
        sq_dist = index.squared_distances(
            points[probe_rows], records["list"][0].as_py(), codes
        )
        is_candidate = sq_dist <= max_sq_dist[:, None]
        entry = np.flatnonzero(is_candidate.any(1))
        probe = probe_rows[is_candidate.any(0)]
        linked = is_candidate[entry][:, is_candidate.any(0)] & (
            points[entry] @ points[probe].T >= min_cosine
        )
        # Count a pair found in both directions only once, where the smaller node is the probe.
        linked &= (node[probe] < node[entry, None]) | ~probe_mask[
            np.ix_(entry, list_idx[probe])
        ]
        n_links[entry] += linked @ copies[probe]
        n_links[probe] += copies[entry] @ linked
        row, column = np.nonzero(linked)
        forest.link(entry[row], probe[column])
    root = forest.roots()[np.searchsorted(forest.nodes, node)]
    return pa.table({"node": node, "root": root, "n_links": n_links}).filter(
        n_links > 0
    )


def _assign_components(distinct_vectors: DataFrame, tile_edges: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` per digest, omitting singleton vectors."""
    ids = distinct_vectors.select("node", "id")
    edges = tile_edges.select("node", "root").distinct().join(ids, "node")
    edges = equi_join(edges, ids.toDF("root", "root_id"), ["root"]).select(
        "id", "root_id"
    )
    degrees = tile_edges.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    return (
        distinct_vectors.join(degrees, "node", "left")
        .join(find_component_roots(edges).toDF("id", "root"), "id", "left")
        .filter("copies > 1 OR n_others IS NOT NULL OR root IS NOT NULL")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(n_others, 0) AS n_links",
            "coalesce(root, id) AS component_id",
        )
    )
