"""Tests for periods, rules, and the path, time and report metric functions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dockclock import Period, Rules
from dockclock.functions import clock, figures, paths
from tests.support import at, evaluate_expression

STRING_SCHEMA = "a string"
STRING_PAIR_SCHEMA = "a string, b string"
TIMESTAMP_PAIR_SCHEMA = "a timestamp_ntz, b timestamp_ntz"


def check(spark, schema, expression, cases):
    """Assert the expression's result for each ``(*inputs, expected)`` case."""
    actual = evaluate_expression(
        spark, schema, [case[:-1] for case in cases], expression
    )
    assert actual == [case[-1] for case in cases]


@pytest.mark.parametrize(
    ("as_of", "first", "last", "label"),
    [
        (date(2024, 3, 31), date(2024, 2, 1), date(2024, 2, 29), "February 2024"),
        (date(2024, 1, 1), date(2023, 12, 1), date(2023, 12, 31), "December 2023"),
    ],
)
def test_month_before(as_of, first, last, label):
    assert Period.month_before(as_of) == Period(first, last)
    assert Period.month_before(as_of).label == label


def test_period_lists_overlapping_months():
    months = Period(date(2023, 11, 30), date(2024, 1, 1)).months()
    assert [month.first_day.month for month in months] == [11, 12, 1]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2024, 2, 1), date(2024, 1, 1))


def test_rules_load_from_toml(tmp_path):
    file = tmp_path / "rules.toml"
    file.write_text("default_target_days = 3\npath_aliases = [['Z:', '//nas']]\n")
    expected = Rules(default_target_days=3, path_aliases=(("Z:", "//nas"),))
    assert Rules.from_toml(str(file)) == expected


def test_canonical_path(spark):
    cases = [
        (r"Y:\Raw\Dépôt.CSV  ", r"\\share\raw\dépôt.csv"),
        (r" copy of y:\a", r" copy of \\share\a"),
        ("СКЛАД\t", "склад\t"),
        (None, None),
    ]
    check(spark, STRING_SCHEMA, paths.canonical_path("a"), cases)


def test_longer_name_requires_strictly_longer_source(spark):
    cases = [
        ("abc", "ab", "abc"),
        ("ab   ", "xy", "xy"),
        (None, "xy", "xy"),
        ("abc", None, None),
    ]
    check(spark, STRING_PAIR_SCHEMA, paths.longer_name("a", "b"), cases)


def test_join_path_propagates_nulls_and_preserves_double_backslash(spark):
    cases = [
        ("a", "b", r"a\b"),
        ("a\\", "b", r"a\\b"),
        (None, "b", None),
        ("a", None, None),
    ]
    check(spark, STRING_PAIR_SCHEMA, paths.join_path("a", "b"), cases)


def test_path_components(spark):
    components = F.array(
        paths.parent_folder("a"), paths.basename("a"), paths.extension("a")
    )
    cases = [
        (r"x\y\a.tar.gz", [r"x\y", "a.tar.gz", "gz"]),
        (r"x.d\plain", ["x.d", "plain", ""]),
        ("bare.csv", ["", "bare.csv", "csv"]),
        ("x\\", ["x", "", ""]),
    ]
    check(spark, STRING_SCHEMA, components, cases)


def test_file_stem(spark):
    cases = [
        (r"x\a.csv.csv", "csv", "a"),
        ("a.csv", "csv", "a.csv"),
        (r"x\a.csv", None, None),
        ("a.csv", None, "a.csv"),
    ]
    check(spark, STRING_PAIR_SCHEMA, paths.file_stem("a", "b"), cases)


def test_logged_map_key_keeps_map_xml_suffix_when_path_has_folder(spark):
    cases = [
        (r"C:\m\Stock.Map.xml ", ["stock", "stock.map.xml"]),
        ("Stock.Map.xml", ["stock", "stock"]),
        (r"C:\m\a.tf.dtsx.xml", ["a", "a"]),
    ]
    check(
        spark,
        STRING_SCHEMA,
        F.array(paths.map_key("a"), paths.logged_map_key("a")),
        cases,
    )


def test_effective_arrival_time(spark):
    created = at("01-22 00:30")
    cases = [
        (created, at("01-18 00:00"), at("01-18 00:00")),
        (created, at("01-17 23:30"), created),
        (created, at("01-23 00:00"), created),
        (created, None, created),
        (None, created, None),
    ]
    check(spark, TIMESTAMP_PAIR_SCHEMA, clock.landed_at("a", "b"), cases)


def test_count_hour_boundaries_ignores_dst(strained_spark):
    cases = [
        (at("01-02 10:59"), at("01-02 11:01"), 1),
        (at("01-02 10:01"), at("01-02 10:59"), 0),
        (at("01-02 00:00"), at("01-01 23:59"), -1),
        (at("03-10 01:30"), at("03-10 03:30"), 2),
        (at("03-10 02:30"), at("03-10 03:30"), 1),
        (None, at("01-02 10:59"), None),
    ]
    check(
        strained_spark,
        TIMESTAMP_PAIR_SCHEMA,
        clock.count_hour_boundaries("a", "b"),
        cases,
    )


def test_elapsed_seconds_preserves_microseconds_across_dst(strained_spark):
    cases = [(at("03-10 02:30"), at("03-10 03:30:00.000001"), Decimal("3600.000001"))]
    check(strained_spark, TIMESTAMP_PAIR_SCHEMA, clock.elapsed_seconds("a", "b"), cases)


def test_truncate_to_hour_in_session_dst_gap(strained_spark):
    cases = [(at("03-10 02:30"), at("03-10 02:00"))]
    check(strained_spark, "a timestamp_ntz", clock.truncate_to_hour("a"), cases)


def test_roll_forward_weekend(spark):
    cases = [
        (at("01-05 23:59"), at("01-05 23:59")),
        (at("01-06 00:00"), at("01-08 00:00")),
        (at("01-07 23:59"), at("01-08 00:00")),
    ]
    check(spark, "a timestamp_ntz", clock.roll_forward_weekend("a"), cases)


def test_weekday_hours(spark):
    cases = [
        (at("01-05 22:30"), at("01-08 01:10"), 3),
        (at("01-06 08:00"), at("01-07 20:00"), 0),
        (at("01-01 00:00"), at("01-15 00:00"), 240),
        (datetime(1899, 12, 29, 23), datetime(1900, 1, 1, 1), 2),
    ]
    check(spark, TIMESTAMP_PAIR_SCHEMA, clock.weekday_hours("a", "b"), cases)


def test_percent_rounds_half_up(spark):
    cases = [
        (1, 3, 33.33),
        (2, 3, 66.67),
        (1, 32, 3.13),
        (201, 20_000, 1.01),
        (0, 7, 0.0),
    ]
    check(spark, "a long, b long", figures.percent("a", "b"), cases)


def test_round_days_rounds_only_exact_halves_to_even(spark):
    cases = [
        (Decimal("0.1250"), 1, 0.12),
        (Decimal("0.1350"), 1, 0.14),
        (Decimal("-0.1250"), 1, -0.12),
        (Decimal("-0.1350"), 1, -0.14),
        (Decimal("125000000000.0001"), 10**12, 0.13),
    ]
    check(
        spark,
        "a decimal(30,4), b long",
        figures.round_days(F.col("a"), F.col("b")),
        cases,
    )


def test_frequency_labels_and_order(spark):
    label_cases = [(None, "Adhoc"), ("  ", "Adhoc"), ("daily ", "daily")]
    check(spark, STRING_SCHEMA, figures.frequency_label("a"), label_cases)
    order_cases = [
        ("DAILY", 1),
        ("Weekly", 2),
        ("biweekly", 3),
        ("Monthly", 4),
        (None, 4),
    ]
    check(spark, STRING_SCHEMA, figures.frequency_order("a"), order_cases)
