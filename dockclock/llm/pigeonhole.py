"""Link 64-bit fingerprints within a Hamming distance, using the general pigeonhole principle.

Partition the bits into ``m`` parts, and give each part a threshold of at least -1 so that the
thresholds sum to ``distance - m + 1``. Two fingerprints within that distance are then within the
threshold in at least one part (Qin et al., 2018). This holds for any partitioning and any such
thresholds, so both can be optimized for cost without losing recall:

- Correlated bits share a part. This concentrates the skew in a few parts, which can be skipped.
- Thresholds are allocated per fingerprint, by dynamic programming on estimated candidate counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.llm.arrays import (
    to_list_array,
    positions_within_groups,
    slices_by_weight,
)
from dockclock.llm.components import UnionFind
from dockclock.llm.frames import TILE_KEY, in_tiles, apply_per_tile
from dockclock.session import shuffle_partitions

BITS = 64
# A part's values are counted in pieces of at most this many bits to bound the histogram size.
PIECE_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 32
RECORDS_PER_CELL = 50_000
PAIR_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class BitPartition:
    """A subset of the bit positions, split into pieces.

    ``neighbours[piece][d][v]`` is the number of values at Hamming distance ``d`` from ``v``.
    """

    pieces: list[list[int]]
    neighbours: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return [bit for piece in self.pieces for bit in piece]

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip up to ``threshold`` of this part's bits."""
        subsets = (
            bits for n in range(threshold + 1) for bits in combinations(self.bits, n)
        )
        return np.array([_bitmask(bits) for bits in subsets], np.uint64)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate each fingerprint's probe and verification cost for each threshold from -1 up."""
        first, *rest = (
            counts[:, _extract_bits(fingerprints, piece)]
            for piece, counts in zip(self.pieces, self.neighbours, strict=True)
        )
        candidates, distances = first, range(len(first))
        for counts in rest:
            probabilities = counts / self.neighbours[0][0].sum()
            convolved = [
                (candidates[: d + 1] * probabilities[d::-1]).sum(0) for d in distances
            ]
            candidates = np.array(convolved)
        probes = np.array([[math.comb(len(self.bits), d)] for d in distances])
        return np.vstack(
            [
                np.zeros(len(fingerprints)),
                np.cumsum(candidates + PROBE_COST * probes, 0),
            ]
        )


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    n_parts: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``(node, root)`` edges connecting distinct ``fingerprint`` values within ``distance``.

    Each task returns a spanning forest of its verified pairs instead of the pairs themselves,
    which preserves the connected components. ``n_parts`` defaults to the cheapest value for the
    number of fingerprints: larger inputs need fewer, wider parts to limit random collisions.
    """
    n_fingerprints = fingerprints.count()
    parts = _fit_bit_partitions(
        fingerprints,
        distance,
        n_parts or _choose_bit_partition_count(n_fingerprints, distance),
    )
    records = fingerprints.select("fingerprint").mapInArrow(
        partial(_generate_entries_and_probes, parts=parts, distance=distance),
        "part int, value long, is_probe boolean, fingerprint long",
    )
    tiles = in_tiles(records, ["part", "value"], "fingerprint", tile_rows).select(
        F.xxhash64("part", "value", *TILE_KEY).alias("tile"), "is_probe", "fingerprint"
    )
    # Most tiles have only one or two rows, so hash them into cells and process each cell at once.
    n_records = n_fingerprints * (
        len(parts) + _count_uniform_probes(len(parts), distance)
    )
    n_cells = max(
        n_records // RECORDS_PER_CELL, 4 * shuffle_partitions(fingerprints.sparkSession)
    )
    cells = tiles.withColumn("cell", F.pmod("tile", F.lit(n_cells)))
    return apply_per_tile(
        cells,
        ["cell"],
        partial(_verify_candidate_pairs, distance=distance),
        "node long, root long",
    )


def group_correlated_bits(correlation: np.ndarray, n_parts: int) -> list[list[int]]:
    """Build evenly sized parts by greedily adding the unassigned bit most correlated with each."""
    abs_corr = np.abs(correlation - np.diag(np.diag(correlation)))
    unassigned, parts = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, n_parts)):
        part = []
        while len(part) < width:
            scores = (
                abs_corr[np.ix_(part, unassigned)].sum(0)
                if part
                else abs_corr[:, unassigned].max(0)
            )
            part.append(unassigned.pop(int(scores.argmax())))
        parts.append(part)
    return parts


def allocate_thresholds(costs: list[np.ndarray], distance: int) -> np.ndarray:
    """Return the thresholds per part and fingerprint that minimize total ``BitPartition.costs``.

    A threshold ``t`` uses ``t + 1`` of ``distance + 1`` units. ``min_costs[u]`` is the minimum
    cost of allocating ``u`` units to the parts processed so far.
    """
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(distance + 2)
        ]
        min_costs = np.array([option.min(0) for option in options])
        choices.append(np.array([option.argmin(0) for option in options]))
    indices = np.arange(min_costs.shape[1])
    remaining = np.full(len(indices), distance + 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[remaining, indices])
        remaining = remaining - allocated[-1]
    return np.array([remaining, *reversed(allocated)]) - 1


def _count_uniform_probes(n_parts: int, distance: int) -> int:
    """Count the probes per fingerprint when thresholds are allocated as evenly as possible."""
    units = map(len, np.array_split(range(distance + 1), n_parts))
    return sum(math.comb(BITS // n_parts, d) for n in units for d in range(n))


def _choose_bit_partition_count(n_fingerprints: int, distance: int) -> int:
    def estimate_cost(n_parts: int) -> float:
        return _count_uniform_probes(n_parts, distance) * (
            PROBE_COST + n_fingerprints / 2 ** (BITS // n_parts)
        )

    return min(range(1, distance + 2), key=estimate_cost)


def _fit_bit_partitions(
    fingerprints: DataFrame, distance: int, n_parts: int
) -> list[BitPartition]:
    """Partition the bits by correlation and build each piece's histogram over all fingerprints."""
    pieces_by_part = [
        [
            piece.tolist()
            for piece in np.array_split(bits, math.ceil(len(bits) / PIECE_BITS))
        ]
        for bits in group_correlated_bits(_bit_correlation(fingerprints), n_parts)
    ]
    pieces = [piece for part in pieces_by_part for piece in part]

    @F.arrow_udf("array<long>")
    def compute_bins(batch: pa.Array) -> pa.Array:
        values = [
            _extract_bits(_to_uint64(batch), p) + (n << PIECE_BITS)
            for n, p in enumerate(pieces)
        ]
        return to_list_array(
            np.stack(values, 1).ravel(), np.full(len(batch), len(pieces))
        )

    bin_counts = (
        fingerprints.select(F.explode(compute_bins("fingerprint")).alias("bin"))
        .groupBy("bin")
        .count()
    )
    histograms = iter(
        _to_dense_array(bin_counts, len(pieces) << PIECE_BITS).reshape(len(pieces), -1)
    )
    return [
        BitPartition(
            part,
            [
                _count_neighbours(next(histograms)[: 1 << len(p)], distance)
                for p in part
            ],
        )
        for part in pieces_by_part
    ]


def _bit_correlation(fingerprints: DataFrame) -> np.ndarray:
    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.ones((len(batch), BITS + 1))
            bits[:, :BITS] = (
                _to_uint64(batch[0])[:, None] >> np.arange(BITS, dtype=np.uint64) & 1
            )
            gram += bits.T @ bits
        yield pa.record_batch({"cell": np.arange(gram.size), "n": gram.ravel()})

    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        compute_gram_matrix, "cell long, n double"
    )
    gram = _to_dense_array(
        partial_sums.groupBy("cell").sum("n"), (BITS + 1) ** 2
    ).reshape(BITS + 1, -1)
    moments = gram / max(gram[BITS, BITS], 1)
    covariance = (moments - np.outer(moments[BITS], moments[BITS]))[:BITS, :BITS]
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _to_dense_array(sparse: DataFrame, size: int) -> np.ndarray:
    """Collect at most ``size`` (index, value) rows into a dense array."""
    indices, values = (column.to_numpy() for column in sparse.toArrow().columns)
    return np.bincount(indices, values, size)


def _count_neighbours(histogram: np.ndarray, distance: int) -> np.ndarray:
    counts = np.zeros((distance + 1, len(histogram)), np.float32)
    counts[0], values = histogram, np.arange(len(histogram))
    for bit in range(len(histogram).bit_length() - 1):
        counts[1:] += counts[:-1, values ^ (1 << bit)]
    return counts


def _generate_entries_and_probes(
    batches: Iterator[pa.RecordBatch], parts: list[BitPartition], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's index entry per part, plus probes for values within threshold."""

    def emit_part_batches(
        part_idx: int, fingerprints: np.ndarray, threshold: int, is_probe: bool
    ) -> Iterator:
        flip_masks = parts[part_idx].flips(threshold)
        part_mask = np.uint64(_bitmask(parts[part_idx].bits))
        for chunk in slices_by_weight(
            np.full(len(fingerprints), len(flip_masks)), PAIR_BATCH_SIZE
        ):
            values = ((fingerprints[chunk, None] & part_mask) ^ flip_masks).ravel()
            yield pa.record_batch(
                {
                    "part": np.full(len(values), part_idx, np.int32),
                    "value": values.view(np.int64),
                    "is_probe": np.full(len(values), is_probe),
                    "fingerprint": np.repeat(fingerprints[chunk], len(flip_masks)).view(
                        np.int64
                    ),
                }
            )

    for batch in batches:
        fingerprints = _to_uint64(batch[0])
        thresholds = allocate_thresholds(
            [part.costs(fingerprints) for part in parts], distance
        )
        for part_idx, part_thresholds in enumerate(thresholds):
            yield from emit_part_batches(part_idx, fingerprints, 0, is_probe=False)
            for threshold in np.unique(part_thresholds[part_thresholds >= 0]):
                yield from emit_part_batches(
                    part_idx,
                    fingerprints[part_thresholds == threshold],
                    threshold,
                    is_probe=True,
                )


def _verify_candidate_pairs(
    probes: pa.Table, entries: pa.Table, distance: int
) -> pa.Table:
    entries = entries.sort_by("tile")
    entry_tiles = entries["tile"].to_numpy()
    probe_tiles = probes["tile"].to_numpy()
    starts = np.searchsorted(entry_tiles, probe_tiles)
    n_candidates = np.searchsorted(entry_tiles, probe_tiles, "right") - starts
    fingerprints = np.r_[
        entries["fingerprint"].to_numpy(), probes["fingerprint"].to_numpy()
    ]
    union_find = UnionFind(fingerprints)
    for chunk in slices_by_weight(n_candidates, PAIR_BATCH_SIZE):
        counts = n_candidates[chunk]
        probe_idx = np.repeat(np.arange(chunk.start, chunk.stop) + len(entries), counts)
        entry_idx = np.repeat(starts[chunk], counts) + positions_within_groups(counts)
        is_match = (
            np.bitwise_count(
                (fingerprints[probe_idx] ^ fingerprints[entry_idx]).view(np.uint64)
            )
            <= distance
        )
        union_find.link(probe_idx[is_match], entry_idx[is_match])
    roots = union_find.roots()
    return pa.table({"node": union_find.nodes, "root": roots}).filter(
        union_find.nodes != roots
    )


def _to_uint64(fingerprints: pa.Array) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _bitmask(bits: list[int] | tuple[int, ...]) -> int:
    return sum(1 << bit for bit in bits)


def _extract_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into the low-order bits."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    ).astype(np.int64)
