"""Tests for boilerplate removal based on the number of distinct sites a line appears on."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockclock.llm import queries
from dockclock.llm.lines import remove_boilerplate
from tests.llm.support import (
    assert_passed_through,
    make_documents,
    with_clashing_columns,
)
from tests.support import assert_arrow_tables_equal, row_counts, run_duckdb_sql

ROWS = [
    (3, "Accept cookies\nown text\n\n Accept cookies\r\nend\n", "a"),
    (2, "Accept cookies", "b"),
    (2, "Accept cookies", "b"),
    (2, "same id\nAccept cookies", ""),
    (None, "Accept cookies\nin two places", None),
    (5, "in two places\n\naccept cookies", "a"),
    (6, "in two places\n", "b"),
    (7, None, "c"),
    (8, "", "c"),
]


def test_line_dedup_matches_exact_counts_on_sample_documents(spark, data_dir):
    expected = run_duckdb_sql(data_dir, queries.TEXT_WITHOUT_BOILERPLATE_SQL)
    assert sum(expected["n_removed"].to_pylist()) > 100
    assert_arrow_tables_equal(queries.line_dedup(spark, data_dir).toArrow(), expected)


def test_handles_nulls_duplicates_blank_lines_and_column_collisions(strained_spark):
    cleaned_df = remove_boilerplate(
        with_clashing_columns(make_documents(strained_spark, ROWS)), min_sites=3
    )
    assert row_counts(cleaned_df, "doc_id", "text", "n_lines", "n_removed") == Counter(
        [
            (3, "own text\n\nend\n", 6, 2),
            *[(2, "", 1, 1)] * 2,
            (2, "same id", 2, 1),
            (None, "in two places", 2, 1),
            (5, "in two places\n\naccept cookies", 3, 0),
            (6, "in two places\n", 2, 0),
            (7, None, 0, 0),
            (8, "", 0, 0),
        ]
    )
    assert_passed_through(cleaned_df, "n_removed")


def test_keep_first_preserves_line_in_first_document(spark):
    cleaned_df = remove_boilerplate(
        make_documents(spark, ROWS), min_sites=3, keep_first=True
    )
    assert set(row_counts(cleaned_df.filter("n_removed > 0"), "doc_id")) == {
        (3,),
        (None,),
    }


@pytest.mark.parametrize("sketch_bits", [4, 8])
def test_threshold_is_exact_with_low_precision_sketches(spark, sketch_bits):
    site_counts = [1, 30, *range(190, 211), 600]
    rows = [
        (n, "\n".join(f"on {s}" for s in site_counts if n < s), f"site{n}")
        for n in range(600)
    ]
    cleaned_df = remove_boilerplate(
        make_documents(spark, rows), 200, sketch_bits=sketch_bits
    )
    remaining_lines = row_counts(
        cleaned_df.filter("text != ''"), F.explode(F.split("text", "\n"))
    )
    assert remaining_lines == {(f"on {s}",): s for s in site_counts if s < 200}


def test_long_text_is_fully_cleaned_without_python_udfs(spark, capsys):
    long_text = "\n".join(f"line {n}\nmenu" for n in range(50_000))
    cleaned_df = remove_boilerplate(
        make_documents(spark, [(1, long_text, "a"), (2, "menu", "b")]), 2
    )
    assert cleaned_df.filter("doc_id = 1").first().text == long_text.replace(
        "\nmenu", ""
    )
    cleaned_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents(spark, [])).isEmpty()
