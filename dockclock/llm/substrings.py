"""Substring deduplication across documents using difference-cover anchors.

A difference cover is a set of residues modulo a period such that every residue is the difference of
two members. Whatever the offset between two copies of a passage, both therefore reach a cover
position at the same word within one period. Short runs of words, the *anchors*, are hashed only at
those positions, about a fifth of the total. Equal windows always share an anchor at the same offset.

Each anchor shared with another document is then expanded left and right into the full windows that
contain it, and those windows are compared by a 96-bit digest. Pairs of occurrences are never built:
an occurrence is marked as a duplicate as soon as it matches one from an earlier document. This is
done within each input slice first, so even a very common passage is shuffled only once per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockclock.llm.arrays import (
    to_list_array,
    positions_within_groups,
    run_start_mask,
    text_slices,
    to_utf8_bytes,
    hash_words,
)
from dockclock.llm.frames import add_derived_columns, lookup_join, temp_column_name
from dockclock.sources.scratch import stage

# Ids are not necessarily unique, so texts are keyed by id and checksum.
TEXT_KEY = ["doc", "version"]
RUN_KEY = ["digest", "check"]
# Each row lists a text's start positions for one word run or, if ``decided``, any marked runs.
RUNS_SCHEMA = (
    "digest long, check int, doc long, version int, starts array<int>, decided boolean"
)
DEDUPED_TEXT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, stop: long>>"

# Odd multipliers for the two polynomial hashes that make up a digest.
HASH_BASES = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues whose pairwise differences cover every residue modulo ``period``."""

    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) != self.period:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the word positions that belong to the cover."""
        return np.isin(
            positions % self.period, np.mod(self.residues, self.period), kind="table"
        )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    cover: DifferenceCover = DifferenceCover(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every passage of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and ids are integers. Windows are matched against the
    original input, and formatting outside the removed spans is preserved. Adds ``n_words``,
    ``n_removed`` and ``removed_spans``, the half-open ranges of removed word positions.

    Null texts stay null and, like empty texts, have zero words. Duplicates within a document or
    between rows with the same id are ignored. Rows with a null id are excluded from matching.
    Duplicate rows are preserved, and empty input gives an empty result.
    """
    if window < cover.period:
        raise ValueError("the window must be at least as long as the cover's period")
    join_keys = {"doc": F.col(id_col).cast("long"), "version": F.hash(text_col)}
    texts = docs.select(*join_keys.values(), text_col).toDF(*TEXT_KEY, "text").dropna()
    with _enable_shuffle_cleanup(docs.sparkSession):
        generate_anchors = partial(_generate_anchors, window=window, cover=cover)
        shared_anchors = stage(
            _mark_duplicate_runs(texts, generate_anchors, mark_first=True)
        )
        expand_anchors = partial(_expand_anchors_to_windows, window=window, cover=cover)
        duplicate_windows = stage(
            _mark_duplicate_runs(texts.join(shared_anchors, TEXT_KEY), expand_anchors)
        )

    starts_col = temp_column_name()
    marked_docs = lookup_join(
        docs,
        duplicate_windows,
        join_keys,
        lambda matched: {starts_col: matched["marks"]},
    )

    @F.arrow_udf(DEDUPED_TEXT_SCHEMA)
    def remove_windows(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, starts in batches:
            yield from (
                _remove_marked_windows(batch[row_slice], starts[row_slice], window)
                for row_slice in text_slices(batch)
            )

    return add_derived_columns(
        marked_docs,
        remove_windows(text_col, starts_col),
        lambda result: {
            text_col: result["text"],
            "n_words": result["n_words"],
            "n_removed": result["n_removed"],
            "removed_spans": result["spans"],
        },
    ).drop(starts_col)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files, which are large, once its table is written."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


class _HashedWords:
    """Word hashes for a slice of texts, concatenated into one array."""

    def __init__(self, texts: pa.RecordBatch):
        hashes_per_text = [hash_words(text) for text in to_utf8_bytes(texts["text"])]
        word_counts = np.array([len(hashes) for hashes in hashes_per_text])
        self._texts = texts
        self._hashes = np.concatenate(hashes_per_text)
        self._owner = np.repeat(np.arange(len(word_counts)), word_counts)
        self.text_starts = np.cumsum(word_counts) - word_counts
        self.position = positions_within_groups(word_counts)
        self._remaining = word_counts[self._owner] - self.position

    def runs(
        self, start_mask: np.ndarray, length: int, checked: bool
    ) -> pa.RecordBatch:
        """Hash each run of ``length`` words that starts in ``start_mask`` and fits in its text."""
        starts = np.flatnonzero(start_mask & (self._remaining >= length))
        check_hash = (
            self._digests(starts, length, HASH_BASES[1]) >> 32
            if checked
            else np.zeros(len(starts))
        )
        return pa.record_batch(
            {
                "digest": self._digests(starts, length, HASH_BASES[0]),
                "check": check_hash.astype(np.int32),
                **{
                    name: self._texts[name].take(self._owner[starts])
                    for name in TEXT_KEY
                },
                "start": self.position[starts].astype(np.int32),
            }
        )

    def _digests(self, starts: np.ndarray, length: int, base: int) -> np.ndarray:
        def powers(multiplier: int) -> np.ndarray:
            return np.cumprod(np.full(len(self._hashes), multiplier, np.uint64))

        prefix_sums = np.r_[np.uint64(0), np.cumsum(self._hashes * powers(base))]
        return (
            (prefix_sums[starts + length] - prefix_sums[starts])
            * powers(pow(base, -1, 2**64))[starts]
        ).view(np.int64)


def _generate_anchors(
    texts: pa.RecordBatch, window: int, cover: DifferenceCover
) -> pa.RecordBatch:
    """Generate an anchor at each cover position.

    Anchors have the maximum length that fits in a window from any start in its first period.
    """
    words = _HashedWords(texts)
    return words.runs(
        cover.holds(words.position), window - cover.period + 1, checked=False
    )


def _expand_anchors_to_windows(
    texts: pa.RecordBatch, window: int, cover: DifferenceCover
) -> pa.RecordBatch:
    """Generate the windows that contain a marked anchor."""
    words = _HashedWords(texts)
    anchor_starts = texts["marks"]
    flat_anchor_starts = anchor_starts.flatten().to_numpy() + np.repeat(
        words.text_starts, anchor_starts.value_lengths()
    )
    starts, stops = _merge_intervals(
        np.maximum(flat_anchor_starts - cover.period + 1, 0), cover.period
    )
    start_mask = np.zeros(len(words.position), bool)
    start_mask.put(
        np.repeat(starts, stops - starts) + positions_within_groups(stops - starts),
        True,
        mode="clip",
    )
    return words.runs(start_mask, window, checked=True)


def _merge_intervals(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent fixed-length intervals and return their starts and stops."""
    starts = np.sort(starts).astype(np.int64)
    has_gap = np.diff(starts) > length
    return starts[np.r_[True, has_gap]], starts[np.r_[has_gap, True]] + length


def _mark_duplicate_runs(
    texts: DataFrame,
    generate_runs: Callable[[pa.RecordBatch], pa.RecordBatch],
    mark_first: bool = False,
) -> DataFrame:
    """Return, per text, the start positions of runs that also occur in an earlier document.

    With ``mark_first``, include runs that occur in any other document.
    """

    def mark_within_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                runs = _sort_runs(generate_runs(batch[row_slice]))
                is_duplicate, is_earliest = _classify_runs(runs, mark_first)
                yield _group_run_starts(runs.filter(is_earliest), decided=False)
                # Known duplicates need no further comparison, so partition them by document id.
                duplicates = runs.filter(is_duplicate).sort_by(
                    [(name, "ascending") for name in TEXT_KEY]
                )
                yield _group_run_starts(
                    duplicates.set_column(0, "digest", duplicates["doc"]), decided=True
                )

    def mark_across_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            decided = np.array(batch["decided"])
            runs = _sort_runs(pa.concat_batches([*carryover, batch.filter(~decided)]))
            is_duplicate, is_earliest = _classify_runs(runs, mark_first)
            yield from (batch.filter(decided), runs.filter(is_duplicate))
            digest = runs["digest"].to_numpy()
            carryover = [runs.filter(is_earliest & (digest == digest[-1:]))]

    return (
        texts.mapInArrow(mark_within_slices, RUNS_SCHEMA)
        .repartition("digest")
        .sortWithinPartitions("digest")
        .mapInArrow(mark_across_slices, RUNS_SCHEMA)
        .groupBy(TEXT_KEY)
        .agg(F.flatten(F.collect_list("starts")).alias("marks"))
    )


def _columns_to_numpy(runs: pa.RecordBatch, names: list[str]) -> list[np.ndarray]:
    return [runs[name].to_numpy() for name in names]


def _sort_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Sort by run key, then text key. Most digests are unique, so only ties need the full key."""
    keys = _columns_to_numpy(runs, RUN_KEY + TEXT_KEY)
    order = np.argsort(keys[0])
    is_group_start = run_start_mask(keys[0][order])
    is_tied = ~(is_group_start & np.roll(is_group_start, -1))
    order[is_tied] = order[is_tied][
        np.lexsort([key[order[is_tied]] for key in reversed(keys)])
    ]
    return runs.take(order)


def _classify_runs(
    runs: pa.RecordBatch, mark_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over sorted runs: duplicates, and runs from each key's earliest document."""
    doc_ids = runs["doc"].to_numpy()
    is_group_start = run_start_mask(*_columns_to_numpy(runs, RUN_KEY))
    group_ids = np.cumsum(is_group_start) - 1
    first_doc = doc_ids[is_group_start][group_ids]
    last_doc = doc_ids[np.roll(is_group_start, -1)][group_ids]
    return first_doc != (last_doc if mark_first else doc_ids), first_doc == doc_ids


def _group_run_starts(runs: pa.RecordBatch, decided: bool) -> pa.RecordBatch:
    """Collect the starts of sorted runs into one ``RUNS_SCHEMA`` row per run key and text key."""
    group_offsets = np.flatnonzero(
        run_start_mask(*_columns_to_numpy(runs, RUN_KEY + TEXT_KEY))
    )
    return (
        runs.select(RUN_KEY + TEXT_KEY)
        .take(group_offsets)
        .append_column(
            "starts",
            to_list_array(runs["start"], np.diff(group_offsets, append=len(runs))),
        )
        .append_column("decided", pa.repeat(decided, len(group_offsets)))
    )


def _remove_marked_windows(
    texts: pa.Array, window_starts: pa.Array, window: int
) -> pa.StructArray:
    """Remove the marked windows and return the cleaned texts, word counts and removed spans."""
    cleaned_texts = to_utf8_bytes(texts)
    n_removed = np.zeros(len(texts), np.int64)
    spans = [[]] * len(texts)
    n_words = [len(text.split()) for text in cleaned_texts]
    for row in np.flatnonzero(window_starts.is_valid()):
        starts, stops = _merge_intervals(window_starts[row].values.to_numpy(), window)
        text = cleaned_texts[row]
        byte_values = np.frombuffer(text, np.uint8)
        in_word = (byte_values != 32) & ((byte_values < 9) | (byte_values > 13))
        offsets = np.r_[np.flatnonzero(in_word & run_start_mask(in_word)), len(text)]
        retained_ranges = zip(
            [0, *offsets[stops]], [*offsets[starts], len(text)], strict=True
        )
        cleaned_texts[row] = b"".join(
            text[start:stop] for start, stop in retained_ranges
        )
        n_removed[row], spans[row] = (stops - starts).sum(), list(
            zip(starts, stops, strict=True)
        )
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    columns = {
        "text": pa.array(
            cleaned_texts, pa.binary(), mask=np.array(texts.is_null())
        ).view(pa.string()),
        "n_words": pa.array(n_words, pa.int64()),
        "n_removed": n_removed,
        "spans": pa.array(spans, pa.list_(span_type)),
    }
    return pa.record_batch(columns).to_struct_array()
