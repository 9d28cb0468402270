"""Tests for the language and quality classifiers: held-out accuracy and no label leakage."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockclock.llm import ngrams, queries
from dockclock.llm.language import fit_language_model, identify_language
from dockclock.llm.quality import fit_quality_model, score_quality
from tests.llm.support import (
    SYLLABLES,
    assert_passed_through,
    make_documents,
    prose,
    with_clashing_columns,
)
from tests.support import row_counts, create_dataframe

LABELLED_TEXT_SCHEMA = "text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [(prose(rng, 30, language), language) for language in [*SYLLABLES] * 40]
    edge_case_rows = [(None, "ghost"), ("123", "digits"), ("unlabelled", None), rows[0]]
    return with_clashing_columns(
        create_dataframe(spark, LABELLED_TEXT_SCHEMA, rows + edge_case_rows)
    )


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_ngrams_are_independent_of_chunk_size(monkeypatch):
    def count_ngrams():
        return Counter(
            np.concatenate([*ngrams.character_ngrams("añb😀" * 9, range(1, 5), 14)])
        )

    unchunked_counts = count_ngrams()
    monkeypatch.setattr(ngrams, "CHARS_AT_ONCE", 5)
    assert (
        count_ngrams() == unchunked_counts
        and unchunked_counts.total() == 36 + 35 + 34 + 33
    )


def test_language_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    docs = queries.read(spark, data_dir, "documents")
    result_df = queries.language_id(spark, data_dir)
    rows = result_df.join(docs, "doc_id").collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2) and 0 < row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99

    corrupted_df = result_df.join(docs, "doc_id").withColumn(
        "lang", F.expr("if(held_out, 'xx', lang)")
    )
    corrupted_df.select(docs.columns).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert row_counts(queries.language_id(spark, str(tmp_path))) == row_counts(
        result_df
    )


def test_groups_related_languages_into_families_and_distinguishes_them(labelled):
    model = fit_language_model(labelled)
    rng = random.Random(2)
    assert model.families == [["coast", "isles"], ["fjord", "north"]]
    for language in [*SYLLABLES] * 20:
        assert model.identify(prose(rng, 12, language).encode())[0] == language


def test_accepts_explicit_language_families(labelled):
    model = fit_language_model(
        labelled, dict.fromkeys(["north", "fjord", "coast"], "mainland")
    )
    assert model.families == [["coast", "fjord", "north"], ["isles"]]
    for language in SYLLABLES:
        assert (
            model.identify(prose(random.Random(3), 20, language).encode())[0]
            == language
        )


def test_language_id_handles_edge_case_rows_and_long_mixed_language_text(
    spark, labelled
):
    rng = random.Random(4)
    long_text = f"{prose(rng, 40_000, 'north')} {prose(rng, 160_000, 'isles')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ ?! 😀"),
        (None, long_text),
        *[(4, prose(rng, 9, "fjord"))] * 2,
    ]
    model = fit_language_model(labelled)
    result_df = identify_language(
        with_clashing_columns(make_documents(spark, rows)), model
    )
    assert row_counts(result_df, "lang_pred", F.col("score") > 0) == {
        ("und", False): 3,
        ("isles", True): 1,
        ("fjord", True): 2,
    }
    assert_passed_through(result_df, "lang_pred", "score")
    assert identify_language(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("a", "only")], ("only", 1))]
)
def test_language_model_handles_zero_or_one_language(spark, rows, expected):
    assert (
        fit_language_model(
            create_dataframe(spark, LABELLED_TEXT_SCHEMA, rows)
        ).identify(b"text")
        == expected
    )


def test_quality_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    labels = queries.read(spark, data_dir, "labels")
    result_df = queries.quality_scores(spark, data_dir)
    rows = result_df.join(labels, "doc_id").collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        held_out = [row for row in rows if row.held_out and row.quality == label]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9

    flipped_label = F.expr("if(held_out, 1 - quality, quality) AS quality")
    result_df.join(labels, "doc_id").select("doc_id", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = queries.read(spark, data_dir, "documents").select("doc_id", "text")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert row_counts(queries.quality_scores(spark, str(tmp_path))) == row_counts(
        result_df
    )


def test_quality_model_learns_labels_with_edge_case_rows_and_long_texts(spark):
    rng = random.Random(5)
    rows = [(n, prose(rng, 30, ("north", "fjord")[n % 2])) for n in range(200)]
    rows += [(200, None), (201, ""), (None, "no id"), rows[0]]
    labels = [*((n, n % 2) for n in range(201)), (0, 0), (None, 1), (1, None), (2, 7)]
    docs = with_clashing_columns(make_documents(spark, rows))
    model = fit_quality_model(
        docs,
        with_clashing_columns(create_dataframe(spark, LABEL_SCHEMA, labels)),
        150,
        steps=3000,
    )

    long_text = f"{prose(rng, 40_000, 'north')} {prose(rng, 200_000, 'fjord')}"
    unseen_rows = [
        (0, prose(rng, 30, "north")),
        (1, long_text),
        (2, None),
        (2, ""),
        (2, ""),
    ]
    scored_df = score_quality(
        with_clashing_columns(make_documents(spark, unseen_rows)), model
    )
    (_, low_score), (_, high_score), (_, empty_score) = sorted(
        row_counts(scored_df, "doc_id", "score")
    )
    assert low_score < 0.1 and high_score > 0.8 and 0 <= empty_score <= 1
    assert_passed_through(scored_df, "score")


def test_quality_model_without_training_data_returns_neutral_score(spark):
    model = fit_quality_model(
        make_documents(spark, []), create_dataframe(spark, LABEL_SCHEMA, [])
    )
    assert (
        score_quality(make_documents(spark, [(1, "text")]), model).first().score == 0.5
    )
    assert score_quality(make_documents(spark, []), model).isEmpty()
