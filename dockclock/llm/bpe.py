"""Byte-pair encoding (BPE) using dynamic programming over prefixes, and the matching decoder.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's concatenated text returns the same two tokens. Each prefix of a word therefore
has a unique last token: of the tokens ending at that position, the one compatible with the last
token of the preceding prefix. An Aho-Corasick automaton over the vocabulary finds those suffixes in
a single pass, and backtracking through the last tokens gives the encoding. This takes linear time
in the word length and never replays a merge.

No shuffle is needed. Each task keeps a bounded cache of encoded words.
"""

from __future__ import annotations

import json
import math
import re
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import takewhile
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dockclock.llm.arrays import (
    iter_text_slices,
    to_list_array,
    slices_by_weight,
    to_utf8_bytes,
)
from dockclock.llm.frames import add_derived_columns

ID_TYPE = np.dtype("<u4")
TEXT, BYTES = pa.string(), pa.binary()
# Code point offset that distinguishes a word's final symbol from the same symbol elsewhere.
WORD_END_SHIFT = 0x1000
# Packs two ids into one integer, which is smaller than a tuple. An odd base spreads hashes evenly.
PAIR_BASE = 0x9E3779B1
REMEMBERED_WORDS = 2**19
MAX_CACHE_ENTRIES = 2**17
MAX_CACHED_LENGTH = 64
# Cache misses become Python objects many times their raw size, so process them in small batches.
NEW_BYTES_AT_ONCE = 2**18
WORDS_PER_CHUNK = 2**14

# Printable Latin-1 in UTF-8, and the normalisers whose only effect on it is lowercasing.
LATIN_RUN_REGEX = re.compile(rb"(?:[!-~]++|\xc2[\xa1-\xbf]|\xc3[\x80-\xbf])++")
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# The standard pre-tokenizer pattern, and its equivalent for lowercase printable Latin-1.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTERS = "a-zªµºß-öø-ÿ"
NUMBERS = "0-9¹²³¼½¾"
LATIN_WORD_REGEX = re.compile(
    WORD_PATTERN.replace(r"\p{L}", LETTERS).replace(r"\p{N}", NUMBERS)
)
# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
UNPRINTABLE_BYTES = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
BYTE_SYMBOLS = [
    256 + UNPRINTABLE_BYTES.index(b) if b in UNPRINTABLE_BYTES else b
    for b in range(256)
]


class Vocabulary:
    """A byte-level BPE vocabulary with an end-of-word suffix, loaded from a ``tokenizers`` file.

    Uses the file's normaliser and pre-tokenizer so that Unicode handling matches its config. Their
    offset tracking is slow, so Latin-1 text takes a fast path that applies the pattern directly.
    """

    def __init__(self, path: str | Path):
        text = Path(path).read_text(encoding="utf-8")
        config = json.loads(text)
        tokenizer = Tokenizer.from_str(text)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._require_supported(config)
        self._splits_plainly = _splits_plainly(config)
        model = config["model"]
        ids = model["vocab"]
        word_end = model["end_of_word_suffix"]
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        names = {token: name for name, token in (ids | self.special).items()}
        self.names = [names.get(token) for token in range(max(names) + 1)]

        token_texts = {ids[symbol]: symbol for symbol in ByteLevel.alphabet()}
        token_texts |= {
            ids[symbol + word_end]: _mark_word_end(symbol)
            for symbol in ByteLevel.alphabet()
        }
        # For each token, the rank of the merge that produces it and its left and right children.
        self._rank, self._left, self._right = (
            array("i", [-1]) * len(self.names) for _ in range(3)
        )
        self._merge_rank: dict[int, int] = {}
        for rank, (first, second) in enumerate(model["merges"]):
            left, right, token = ids[first], ids[second], ids[first + second]
            pair = left * PAIR_BASE + right
            # A merge is unreachable if an earlier one always consumes symbols from both children.
            if left in token_texts and right in token_texts and self._compatible(pair):
                token_texts[token] = token_texts[left] + token_texts[right]
                self._rank[token], self._left[token], self._right[token] = (
                    rank,
                    left,
                    right,
                )
                self._merge_rank[pair] = rank
        self._suffixes = ahocorasick.Automaton()
        for token, token_text in token_texts.items():
            self._suffixes.add_word(token_text, (token, len(token_text)))
        self._suffixes.make_automaton()

    def _require_supported(self, config: dict) -> None:
        model = config["model"]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            not (
                model.get("end_of_word_suffix") and self._normalizer and self._splitter
            )
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or any(token[flag] for token in config["added_tokens"] for flag in flags)
            or config["decoder"]
            or self._words("a \n b") != ["a", "b"]
        ):
            raise ValueError(
                "expected a plain byte-level BPE with word ends and no white space"
            )

    def _words(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def _compatible(self, pair: int) -> bool:
        """Undo both tokens' merges, latest first, checking that no cross-boundary merge has priority."""
        rank_limit, (left, right) = math.inf, divmod(pair, PAIR_BASE)
        while self._merge_rank.get(left * PAIR_BASE + right, math.inf) >= rank_limit:
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, self._right[left]
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                rank_limit = right_rank + 1
                right = self._left[right]
            else:
                return True
        return False

    def encode_word(
        self, word: str, is_compatible: Callable | None = None
    ) -> list[int]:
        """Return the token ids for one word, given in the pre-tokenizer's output form."""
        is_compatible = is_compatible or self._compatible
        # For each prefix, track its last token and the end position of the previous token.
        last_token = [None] * len(word)
        prev_end = [None] * len(word)
        for end, (token, length) in self._suffixes.iter(_mark_word_end(word)):
            if last_token[end] is None and (
                length > end
                or is_compatible(last_token[end - length] * PAIR_BASE + token)
            ):
                last_token[end], prev_end[end] = token, end - length
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_token[end])
            end = prev_end[end]
        return ids[::-1]

    def encoder(self) -> Callable[[bytes], bytes]:
        """Return a wrapper around ``batch_encoder`` that encodes a single UTF-8 text."""
        encode_texts = self.batch_encoder()
        return lambda text: encode_texts(pa.array([text], BYTES))[0].as_py()

    def batch_encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts as packed token ids, using its own cache."""
        longest_first = sorted(self.special, key=len, reverse=True)
        special_regex = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Words never contain spaces, so a leading space marks a special token.
        special_ids = {f" {name}": [token] for name, token in self.special.items()}
        is_compatible = lru_cache(MAX_CACHE_ENTRIES)(self._compatible)

        def pre_tokenize(segment: bytes) -> list[str]:
            text = segment.decode(errors="replace")
            can_use_fast_path = self._splits_plainly and LATIN_RUN_REGEX.fullmatch(
                segment
            )
            if can_use_fast_path and not special_regex.search(text):
                words = LATIN_WORD_REGEX.findall(text.lower())
                return words if text.isascii() else list(map(_to_byte_symbols, words))
            words = []
            for part in special_regex.split(text):
                words += [f" {part}"] if part in self.special else self._words(part)
            return words

        @_EncodingCache
        def encode_words(words: pa.Array) -> pa.Array:
            ids = (
                special_ids.get(w) or self.encode_word(w, is_compatible)
                for w in words.to_pylist()
            )
            return pa.array(map(_pack_ids, ids), BYTES)

        @_EncodingCache
        def encode_segments(segments: pa.Array) -> pa.Array:
            words = pa.array(map(pre_tokenize, to_utf8_bytes(segments)), pa.list_(TEXT))
            return _encode_and_concat(words, encode_words)

        def encode_texts(texts: pa.Array) -> pa.Array:
            segments = pc.ascii_split_whitespace(
                texts.cast(BYTES).fill_null(b"").view(TEXT)
            )
            return _encode_and_concat(segments, encode_segments)

        return encode_texts


class _EncodingCache:
    """Decorator for a string-array to binary-array function that caches results for short strings.

    Entries are stored in Arrow arrays, which use far less memory than Python objects. When full,
    the cache evicts its newer half, since frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._known = pa.schema({"key": TEXT, "value": BYTES}).empty_table()

    def __call__(self, keys: pa.Array) -> pa.Array:
        encoded_keys = keys.dictionary_encode()
        unique_keys = encoded_keys.dictionary
        tables = [self._known.filter(pc.is_in(self._known["key"], unique_keys))]
        misses = unique_keys.filter(pc.invert(pc.is_in(unique_keys, tables[0]["key"])))
        for chunk in slices_by_weight(
            pc.binary_length(misses).to_numpy(), NEW_BYTES_AT_ONCE
        ):
            tables.append(
                pa.table({"key": misses[chunk], "value": self._compute(misses[chunk])})
            )
        if len(misses):
            self._remember(pa.concat_tables(tables[1:]))
        results = pa.concat_tables(tables)
        indices = pc.index_in(unique_keys, results["key"]).take(encoded_keys.indices)
        return results["value"].combine_chunks().take(indices)

    def _remember(self, new: pa.Table) -> None:
        cacheable = new.filter(
            pc.less_equal(pc.binary_length(new["key"]), MAX_CACHED_LENGTH)
        )
        cache = pa.concat_tables([self._known, cacheable])
        if len(cache) > REMEMBERED_WORDS:
            cache = cache[: REMEMBERED_WORDS // 2]
        # Compact only the small trailing chunks; compacting all of them would double memory use.
        chunks = cache.to_batches()
        full_chunks = list(
            takewhile(lambda chunk: len(chunk) >= WORDS_PER_CHUNK, chunks)
        )
        tail = pa.Table.from_batches(
            chunks[len(full_chunks) :], cache.schema
        ).combine_chunks()
        self._known = pa.Table.from_batches(
            full_chunks + tail.to_batches(), cache.schema
        )


def _encode_and_concat(
    pieces: pa.ListArray, encode_pieces: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each row's pieces and concatenate their packed ids."""
    packed = to_list_array(
        encode_pieces(pieces.flatten()), pieces.value_lengths().to_numpy()
    )
    return pc.binary_join(packed, pa.scalar(b"", BYTES))


def _splits_plainly(config: dict) -> bool:
    """Return whether lowercasing and ``LATIN_WORD_REGEX`` are enough to pre-tokenize Latin-1 text."""
    match config["pre_tokenizer"].get("pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            config["normalizer"].get("normalizers") == LOWERCASE_NORMALIZERS
        ):
            return pattern == WORD_PATTERN
    return False


def _to_byte_symbols(word: str) -> str:
    return word.encode().decode("latin-1").translate(BYTE_SYMBOLS)


def _mark_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + WORD_END_SHIFT)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's flattened token ids and the token count of each row."""
    rows = to_utf8_bytes(packed)
    counts = np.array([len(row) for row in rows]) // ID_TYPE.itemsize
    return np.frombuffer(b"".join(rows), ID_TYPE), counts


def _decode_ids(packed: pa.Array, names: pa.Array) -> pa.Array:
    """Join each row's token strings. ``names`` must end with a null sentinel for unknown ids."""
    ids, counts = _unpack_ids(packed)
    tokens = names.take(np.minimum(ids, len(names) - 1))
    unknown_id_rows = np.searchsorted(
        np.cumsum(counts), np.flatnonzero(tokens.is_null()), "right"
    )
    counts -= np.bincount(unknown_id_rows, minlength=len(counts))
    return pc.binary_join(to_list_array(tokens.drop_null(), counts), " ")


def _id_columns(ids: Column) -> dict[str, Column]:
    return {
        "token_ids": ids,
        "n_tokens": (F.length(ids) / ID_TYPE.itemsize).cast("long"),
    }


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, a binary column of packed little-endian uint32 values.

    This is the format that trainers memory-map; use ``packed_ids_to_array`` to get an array.
    Special tokens in the text are encoded as such, but none are inserted. Null or empty text
    produces no tokens. Rows are processed independently, and empty input gives empty output.
    """

    @F.arrow_udf("binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(vocabulary.batch_encoder(), iter_text_slices(batches))

    return add_derived_columns(docs, encode_udf(text_col), _id_columns)


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``: the packed ids as space-separated token strings, including special tokens.

    This matches the behaviour of a tokenizer file with no decoder. Null decodes to an empty
    string, and out-of-vocabulary ids are skipped.
    """
    names = [*vocabulary.names, None]

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_to_token = pa.array(names, pa.string())
        for packed in iter_text_slices(batches):
            yield _decode_ids(packed, id_to_token)

    return docs.withColumn("decoded", decode_udf(ids_col))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Run the equivalent of ``encode`` followed by ``decode`` in one Python worker per task.

    Chaining the two functions needs two workers. Spark reuses either worker for either UDF, so
    both end up with the memory footprint of an encoder.
    """

    @F.arrow_udf("struct<token_ids: binary, decoded: string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_to_token = pa.array([*vocabulary.names, None], pa.string())
        for ids in map(vocabulary.batch_encoder(), iter_text_slices(batches)):
            yield pa.StructArray.from_arrays(
                [ids, _decode_ids(ids, id_to_token)], ["token_ids", "decoded"]
            )

    return add_derived_columns(
        docs,
        round_trip_udf(text_col),
        lambda result: _id_columns(result["token_ids"])
        | {"decoded": result["decoded"]},
    )


def packed_ids_to_array(packed_ids: Column | str) -> Column:
    """Convert packed token ids to an integer array column."""

    @F.arrow_udf("array<int>")
    def unpack_udf(packed: pa.Array) -> pa.Array:
        ids, counts = _unpack_ids(packed)
        return to_list_array(ids.astype(np.int32), counts)

    return unpack_udf(packed_ids)
