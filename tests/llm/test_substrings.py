"""Tests for repeated passage removal against a brute-force sliding window reference."""

import random
from collections import Counter

import pytest

from dockclock.llm import queries
from dockclock.llm.substrings import DifferenceCover, remove_repeated_passages
from tests.llm.support import (
    assert_passed_through,
    make_documents,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_arrow_tables_equal, row_counts, run_duckdb_sql


def expected_cuts(rows, window):
    def enumerate_windows(words):
        return enumerate(zip(*(words[shift:] for shift in range(window)), strict=False))

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, passage in enumerate_windows(split_words(text)):
            first_doc_ids.setdefault(passage, doc_id)
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, passage in enumerate_windows(words)
            if doc_id is not None and first_doc_ids[passage] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected[doc_id, remaining_words, len(words), len(removed_indices)] += 1
    return expected


def actual_cuts(result_df):
    rows = result_df.select("doc_id", "text", "n_words", "n_removed").collect()
    return Counter(
        (doc_id, tuple(split_words(text)), *counts) for doc_id, text, *counts in rows
    )


def make_numbered_words(prefix, n_words):
    return " ".join(f"{prefix}{number}" for number in range(n_words))


def test_substring_dedup_matches_sql_reference_on_sample_documents(spark, data_dir):
    expected = run_duckdb_sql(data_dir, queries.WORDS_WITHOUT_REPEATED_PASSAGES_SQL)
    assert sum(expected["n_removed"].to_pylist()) > 10_000
    assert_arrow_tables_equal(
        queries.substring_dedup(spark, data_dir).toArrow(), expected
    )


def test_removes_50_word_but_not_49_word_repeats_at_all_offsets(spark):
    rows = []
    for offset_a in range(31):
        for offset_b in range(31):
            full_passage = make_numbered_words(f"w{offset_a}.{offset_b}.", 50)
            short_passage = make_numbered_words(f"s{offset_a}.{offset_b}.", 49)
            for offset in (offset_a, offset_b):
                unique_prefix = make_numbered_words(f"own{len(rows)}.", offset)
                rows.append(
                    (
                        len(rows),
                        f"{unique_prefix} {full_passage} only{len(rows)} {short_passage}",
                    )
                )
    result_df = remove_repeated_passages(make_documents(spark, rows))
    assert row_counts(result_df.selectExpr("doc_id % 2", "n_removed")) == {
        (0, 0): 961,
        (1, 50): 961,
    }


@pytest.mark.parametrize(
    ("window", "cover"), [(9, (7, (0, 1, 3))), (13, (13, (0, 1, 3, 9)))]
)
def test_overlapping_repeats_match_reference_with_two_word_vocabulary(
    spark, window, cover
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(window)
    texts = (" ".join(rng.choices("aé", k=rng.randrange(40))) for _ in range(90))
    rows = [(rng.randrange(-20, 60), text) for text in texts]
    result_df = remove_repeated_passages(
        make_documents(session, rows), window, DifferenceCover(*cover)
    )
    assert actual_cuts(result_df) == expected_cuts(rows, window)


def test_handles_edge_case_rows_and_column_name_collisions(strained_spark):
    passage = make_numbered_words("p", 60)
    rows = [
        (None, passage),
        (1, f"{passage} {passage}"),
        (1, passage),
        (2, None),
        (3, ""),
    ]
    rows += [(4, f" Before\n\n{passage.replace(' ', '\t\r\n')}\vafter all ")] * 2
    rows += [
        (5, passage.upper()),
        (6, " \n"),
        (7, "echo " * 100_000),
        (8, "echo " * 50),
    ]
    rows += [(9, f"{make_numbered_words('long', 100_000)} {passage}")]
    result_df = remove_repeated_passages(
        with_clashing_columns(make_documents(strained_spark, rows))
    )
    assert actual_cuts(result_df) == expected_cuts(rows, 50)
    rows_by_id = {
        row.doc_id: row for row in result_df.filter("doc_id IN (2, 4)").collect()
    }
    assert rows_by_id[2].text is None
    assert (rows_by_id[4].text, rows_by_id[4].removed_spans) == (
        " Before\n\nafter all ",
        [(1, 61)],
    )
    assert_passed_through(result_df, "n_words", "n_removed")


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
