"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import os
import random
import struct
import tracemalloc
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockclock.llm import bpe, queries
from tests.llm.support import (
    assert_passed_through,
    make_documents,
    with_clashing_columns,
)
from tests.support import row_counts, create_dataframe, run_duckdb_sql

EDGE_CASE_TEXTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
    "ΟΔΟΣ",
    "İ",
]
EDGE_CASE_TEXTS += [
    *" \n\x1c\x85  ́\x00!1²",
    "e",
    "aaaa",
    "th",
    "在",
    "😀",
    "👩‍👩‍👧",
    "가",
]


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def vocabulary(path):
    return bpe.Vocabulary(path)


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_round_trip_matches_reference_on_sample_documents(spark, data_dir, library):
    expected = Counter()
    for doc_id, text in row_counts(
        run_duckdb_sql(data_dir, "SELECT doc_id, text FROM documents")
    ):
        ids, decoded = round_trip(library, text)
        digests = (
            sha256(data).hexdigest() for data in (pack_ids(ids), decoded.encode())
        )
        expected[doc_id, len(ids), *digests] += 1
    assert row_counts(queries.bpe_round_trip(spark, data_dir)) == expected


@settings(max_examples=1500, deadline=None)
@given(fragments=st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(max_size=6)))
def test_encoding_matches_reference_for_arbitrary_text(vocabulary, library, fragments):
    text = "".join(fragments)
    assert vocabulary.encoder()(text.encode()) == pack_ids(round_trip(library, text)[0])


def test_encoding_matches_reference_for_all_latin1_pairs(vocabulary, library):
    encode_text = vocabulary.encoder()
    for first in map(chr, range(256)):
        text = " ".join(
            f"{first}{second} A{first}{second}'S" for second in map(chr, range(256))
        )
        assert encode_text(text.encode()) == pack_ids(round_trip(library, text)[0])


def test_encoding_matches_reference_for_single_and_concatenated_tokens(
    vocabulary, library
):
    rng = random.Random(1)
    subwords = [name.removesuffix("</w>") for name in vocabulary.names[:-2]]
    for word in [
        *subwords,
        *("".join(rng.choices(subwords, k=3)) for _ in range(5000)),
    ]:
        assert vocabulary.encode_word(word) == [
            token.id for token in library.model.tokenize(word)
        ]


@pytest.mark.parametrize("seed", range(5))
def test_handles_random_merge_rules_including_unreachable_ones(path, tmp_path, seed):
    rng = random.Random(seed)
    config = json.loads(path.read_text()) | {"added_tokens": []}
    ids = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 512
    }
    symbols, merges = ["a", "b", "a</w>", "b</w>"], []
    while len(merges) < 40:
        left, right = rng.choices(symbols, k=2)
        if "</w>" not in left and len(left + right) < 10 and left + right not in ids:
            ids[left + right] = len(ids)
            symbols.append(left + right)
            merges.append([left, right])
    config["model"] |= {"vocab": ids, "merges": merges}
    (tmp_path / "made_up.json").write_text(json.dumps(config))
    text = " ".join(
        "".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(2000)
    )
    expected, _ = round_trip(Tokenizer.from_str(json.dumps(config)), text)
    assert bpe.Vocabulary(tmp_path / "made_up.json").encoder()(
        text.encode()
    ) == pack_ids(expected)


def test_handles_edge_case_rows_and_column_collisions(spark, vocabulary, library):
    texts = [
        None,
        "",
        " \n",
        "twice",
        "twice",
        "x" * 200_000,
        "Many words. " * 50_000,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    result_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    rows = result_df.withColumn("ids", bpe.packed_ids_to_array("token_ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.ids, row.decoded) == round_trip(library, row.text)
        assert row.n_tokens == len(row.ids)
    assert_passed_through(result_df, "token_ids")


def test_encode_and_decode_matches_separate_calls(spark, vocabulary):
    texts = [
        None,
        "",
        " \n",
        "twice",
        "twice",
        "Many words. " * 200_000,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts])
    ).coalesce(1)
    sequential_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    fused_df = bpe.encode_and_decode(docs, vocabulary)
    assert fused_df.dtypes == sequential_df.dtypes
    assert row_counts(fused_df) == row_counts(sequential_df)


def test_tokenization_uses_one_python_worker_per_task(spark, capsys):
    queries.with_tokens(make_documents(spark, [(1, "some words")])).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_word_cache_memory_per_entry_is_bounded(vocabulary):
    rng = random.Random(1)
    encode_text = vocabulary.encoder()
    words = {"".join(rng.choices("xqz", k=10)) for _ in range(20_000)}
    text = " ".join(words).encode()
    encode_text(b"first use")
    arrow_baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encode_text(text)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_baseline
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 120 * len(words)


def test_batch_encoding_matches_reference_under_cache_eviction(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 64)
    monkeypatch.setattr(bpe, "WORDS_PER_CHUNK", 8)
    monkeypatch.setattr(bpe, "NEW_BYTES_AT_ONCE", 32)
    rng = random.Random(1)
    encode_texts = vocabulary.batch_encoder()
    fragments = [*EDGE_CASE_TEXTS, *" \t\r\x0b\x0c", "long" * 20]
    for _ in range(200):
        texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(6)]
        texts = rng.sample([None, "", *texts], rng.randrange(9))
        actual = encode_texts(pa.array(["before", *texts])[1:])
        assert actual.to_pylist() == [
            pack_ids(round_trip(library, text)[0]) for text in texts
        ]


def test_decode_skips_unknown_token_ids(spark, vocabulary):
    rows = [
        [None],
        [pack_ids([2**32 - 1])],
        [pack_ids([512, 60_000, 513])],
        [pack_ids([70_000, 514])],
    ]
    result_df = bpe.decode(
        create_dataframe(spark, "token_ids binary", rows).coalesce(1), vocabulary
    )
    assert [row.decoded for row in result_df.collect()] == ["", "", "in th", "an"]


def test_empty_input_returns_no_rows(spark):
    assert queries.with_tokens(make_documents(spark, [])).collect() == []


def test_rejects_unsupported_vocabulary_type(path):
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary(path.with_name("byte_bpe_50k.json"))
