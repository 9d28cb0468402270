"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are scanned once to compute fingerprints. Documents are then deduplicated by fingerprint, so
exact duplicates add no comparison cost. ``pigeonhole`` finds edges between distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockclock.llm.arrays import iter_text_slices, to_utf8_bytes
from dockclock.llm.components import find_component_roots
from dockclock.llm.frames import salted_lookup_join, row_key, temp_column_name
from dockclock.llm.pigeonhole import BITS, find_hamming_edges
from dockclock.operators.skew import equi_join
from dockclock.sources.scratch import stage

SEED = 42
SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash fingerprint as a signed 64-bit integer.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is 1 if it is set
    in the XXH64 of more than half the shingles, counting duplicates. A text shorter than a shingle
    is treated as a single shingle. Null texts and texts with no words have fingerprint zero.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(
                [
                    _compute_fingerprint(text, shingle_words)
                    for text in to_utf8_bytes(texts)
                ],
                pa.int64(),
            )

    return compute_fingerprints(text)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words, strict=False)), repeat(SEED)
    )
    n_shingles = len(words) - len(shifted_words) + 1
    bit_counts = np.zeros(BITS, np.int64)
    for _ in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        hash_batch = np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, BITS).sum(0, np.uint16)
        )
    return int(np.packbits(bit_counts * 2 > n_shingles).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``fingerprint`` and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and no link is
    missed. The component id is the smallest document id in the connected component.

    Null and empty texts have fingerprint zero and are linked as usual. Rows with a null id are also
    linked, but a component id is null only if all ids in the component are null. Duplicate rows are
    preserved, other columns are ignored, and empty input gives an empty result.
    """
    fingerprints, representatives = _find_representatives(
        docs, shingle_words, max_distance, id_col, text_col
    )
    grouped = salted_lookup_join(
        fingerprints,
        representatives.filter("shared").selectExpr(
            "fingerprint", "leader.id AS component_id"
        ),
        {"fingerprint": F.col("fingerprint")},
        "doc",
        lambda group: {
            "component_id": F.coalesce(group["component_id"], F.col("doc.id"))
        },
    )
    return grouped.select(F.col("doc.id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``: the smallest id, nulls last."""
    _, representatives = _find_representatives(
        docs, shingle_words, max_distance, id_col, text_col
    )
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    # Order rows with the same id and text by their other columns, so reruns keep the same row.
    tiebreaker = F.struct(docs.drop(text_col)["*"]).cast("string")
    return (
        docs.withColumn(key_col, row_key(id_col, text_col))
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(F.col(row_number_col) == 1)
        .join(
            representatives.select(F.col("leader").alias(key_col)).distinct(),
            key_col,
            "left_semi",
        )
        .drop(key_col, row_number_col)
    )


def _find_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return document fingerprints and each fingerprint's component representative (``leader``)."""
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"a shingle needs a word, and the distance must be from 0 to {BITS - 1}"
        )
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    fingerprints = stage(
        docs.select(row_key(id_col, text_col).alias("doc"), fingerprint)
    )
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.expr("min(struct(doc.id IS NULL AS unnamed, doc)) AS first"),
            F.expr("count(*) > 1 AS shared"),
        )
    )
    roots = find_component_roots(
        find_hamming_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    members = roots.union(roots.select("root", "root").distinct())
    min_doc_per_root = (
        members.join(distinct_fingerprints, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("top"))
    )
    representatives = distinct_fingerprints.join(
        equi_join(members, min_doc_per_root, ["root"]), "fingerprint", "left"
    ).selectExpr(
        "fingerprint",
        "coalesce(top, first).doc AS leader",
        "shared OR top IS NOT NULL AS shared",
    )
    return fingerprints, representatives
