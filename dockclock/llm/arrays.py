"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2**21


def slices_by_weight(weights: np.ndarray, budget: int) -> list[slice]:
    """Return consecutive slices whose total weight, excluding the first item, is under ``budget``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // budget)) + 1
    )
    bounds = [0, *split_points.tolist(), len(weights)]
    return [slice(start, stop) for start, stop in pairwise(bounds) if start < stop]


def text_slices(texts: pa.Array) -> list[slice]:
    """Return slices of about ``SLICE_BYTES`` each, without splitting any text."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
    )


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split each batch of texts into smaller batches using ``text_slices``."""
    return (texts[chunk] for texts in batches for chunk in text_slices(texts))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes (empty for null), which ``bytes.split`` can split into words."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def hash_words(text: bytes) -> np.ndarray:
    """Split on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. n - 1`` for each count ``n``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), values
    )
