"""Tests for the five corpus pipeline stages, both end to end and in isolation."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from dockclock.sources.scratch import stage
from tests.llm.support import prose, with_clashing_columns, split_words
from tests.support import row_counts, create_dataframe

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_ROWS = [
    *[(1, "Twice the same", "north", "a", 14)] * 2,
    (2, None, None, None, None),
    (3, "", "north", "a", 0),
    (None, "long " * 100_000, None, None, None),
]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    texts = {n: prose(rng, 200, ("north", "coast")[n % 2]) for n in range(120)}
    rows = [(n, f"{text}\nAll rights reserved.") for n, text in texts.items()]
    rows += [
        (120, "404 !!!"),
        (122, texts[2].upper()),
        (124, texts[4].replace(" ", "  ")),
    ]
    rows += [(n, texts[6]) for n in range(130, 150, 2)]
    input_rows = [
        (n, text, ("north", "coast")[n % 2], f"s{n % 7}", len(text)) for n, text in rows
    ]
    docs = create_dataframe(spark, INPUT_SCHEMA, input_rows)
    stage_outputs = {}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, run_stage in STAGES[:-1]:
        docs = stage(run_stage(spark, docs, "unused"))
        assert docs.columns == DOCUMENT_COLUMNS
        stage_outputs[name] = docs.collect()

    assert {row.doc_id for row in stage_outputs["language_id"]} == {
        n for n, _ in rows
    } - {120}
    cleaned_texts = {
        row.doc_id: row.text
        for row in stage_outputs["line_dedup"]
        if row.n_chars == len(row.text)
    }
    assert cleaned_texts == texts | {n: dict(rows)[n] for n in (0, 122, 124)}
    assert sorted(row.doc_id for row in stage_outputs["simhash_dedup"]) == list(texts)
    copies = Counter(row.doc_id for row in stage_outputs["source_mix"])
    assert set(copies.values()) == {1, 2} and copies.keys() < texts.keys()
    n_words = sum(len(split_words(row.text)) for row in stage_outputs["source_mix"])
    assert n_words == pytest.approx(1.5 * 120 * 200, rel=0.02)

    tokenized = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in tokenized) == copies
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in tokenized)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [1, 1, None]),
        ("line_dedup", [1, 1, 2, 3, None]),
        ("simhash_dedup", [1, 2, None]),
        ("source_mix", [1, 1, 1, 1, 2, 3, 3, None]),
        ("bpe_round_trip", [1, 1, 2, 3, None]),
    ],
)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, name, kept
):
    run_stage = dict(STAGES)[name]
    result_df = run_stage(
        spark,
        with_clashing_columns(create_dataframe(spark, INPUT_SCHEMA, EDGE_CASE_ROWS)),
        "unused",
    )
    assert row_counts(stage(result_df), "doc_id") == Counter(zip(kept))
    assert (
        run_stage(
            spark, stage(create_dataframe(spark, INPUT_SCHEMA, [])), "unused"
        ).collect()
        == []
    )


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    rows = [(1, "Words", None, "a", 5), (2, "1 2 3", None, "a", 5)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_dataframe(spark, INPUT_SCHEMA, rows), "unused"
    )
    assert list(row_counts(filtered_df)) == rows[:1]


def test_language_filter_uses_one_python_worker_per_task(spark, capsys):
    rng = random.Random(1)
    rows = [
        (n, prose(rng, 50, lang), lang, "a", 0)
        for n, lang in enumerate(["north", "coast"])
    ]
    corpus_pipeline.keep_known_languages(
        spark, create_dataframe(spark, INPUT_SCHEMA, rows), "unused"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
