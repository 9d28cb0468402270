"""Hashed n-gram features over full texts, and collection of training examples."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.llm.arrays import iter_text_slices, to_utf8_bytes
from dockclock.session import shuffle_partitions

# Sparse feature vector: the hash buckets of a text's n-grams, and a weight for each bucket.
Features = tuple[np.ndarray, np.ndarray]

CHARS_AT_ONCE = 2**18
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def character_ngrams(
    text: str, lengths: range, bucket_bits: int
) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all character n-grams of the given lengths, one chunk at a time."""
    for start in range(0, len(text), CHARS_AT_ONCE):
        chunk = text[start : start + CHARS_AT_ONCE + lengths[-1] - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        hashes = code_points * HASH_MULTIPLIER
        buckets = []
        for length in range(1, lengths[-1] + 1):
            if length > 1:
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
                ) * HASH_MULTIPLIER
            if length in lengths:
                buckets.append(hashes[:CHARS_AT_ONCE] >> (32 - bucket_bits))
        yield np.concatenate(buckets)


def bucket_frequencies(buckets: Iterable[np.ndarray], bucket_bits: int) -> Features:
    """Return the non-empty buckets and their relative frequencies."""
    counts = sum(np.bincount(chunk, minlength=1 << bucket_bits) for chunk in buckets)
    indices = np.flatnonzero(counts > 0)
    counts = counts[indices].astype(np.float32)
    return indices, counts / counts.sum()


def collect_examples(
    sample: DataFrame, extract_features: Callable[[bytes], Features]
) -> tuple[list[Features], list]:
    """Collect the features and ``label`` of each ``text`` in a bounded sample, in ``ticket`` order.

    Features are extracted on the executors, so the size of each collected row is bounded regardless
    of text length.
    """

    @F.arrow_udf("buckets binary, weights binary")
    def encode_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            features = (extract_features(text) for text in to_utf8_bytes(texts))
            rows = [
                (b.astype("<u2").tobytes(), w.astype("<f4").tobytes())
                for b, w in features
            ]
            yield pa.array(
                rows, pa.struct({"buckets": pa.binary(), "weights": pa.binary()})
            )

    repartitioned = sample.repartition(
        shuffle_partitions(sample.sparkSession), "ticket"
    )
    table = repartitioned.select(
        "ticket", "label", encode_features("text").alias("features")
    ).toArrow()
    order = np.argsort(table["ticket"].to_numpy(), kind="stable")
    examples = [
        (
            np.frombuffer(row["buckets"].as_buffer(), "<u2"),
            np.frombuffer(row["weights"].as_buffer(), "<f4"),
        )
        for row in table["features"]
    ]
    return [examples[i] for i in order], table["label"].take(order).to_pylist()
