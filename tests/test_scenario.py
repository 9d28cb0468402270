"""End-to-end tests from logs to reports, using one month of manually calculated results."""

from collections import Counter

import pytest

from dockclock import Rules, Tables
from dockclock.functions.paths import basename
from dockclock.operators.counting import to_fact_counts
from dockclock.plans.fact_build import FactBuild
from dockclock.reports.summaries import (
    frequency_summary,
    hour_counts,
    order_by_frequency,
)
from dockclock.sources.scratch import stage
from tests import scenario
from tests.support import JANUARY, row_counts, write_input_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(
        spark,
        write_input_tables(tmp_path_factory.mktemp("logs"), scenario.build_records()),
    )


@pytest.fixture(scope="module")
def facts(tables):
    return stage(FactBuild(tables, JANUARY).facts())


@pytest.fixture(scope="module", params=["listed first", "counted from the logs"])
def counted(request, tables, facts):
    if request.param == "listed first":
        return to_fact_counts(facts)
    return stage(FactBuild(tables, JANUARY).timed_counts())


def turnaround_row_counts(facts):
    return row_counts(facts, basename("path"), "turnaround_hours", "frequency")


def test_facts(facts):
    expected = [
        (name, hours, frequency)
        for name, hours, _, frequency in scenario.EXPECTED_FACTS
    ]
    assert turnaround_row_counts(facts) == Counter(expected)


def test_facts_with_weekends_rolled_forward_and_last_day_included(tables):
    rules = Rules(weekend_to_monday=True, include_last_day=True)
    expected = [
        (name, hours, frequency)
        for name, _, hours, frequency in scenario.EXPECTED_FACTS
    ]
    actual = turnaround_row_counts(FactBuild(tables, JANUARY, rules).facts())
    assert actual == Counter([*expected, ("sales7.csv", None, "Daily")])


def test_summary_is_sorted_in_report_order(counted):
    sorted_rows = order_by_frequency(frequency_summary(hour_counts(counted))).collect()
    assert [row.frequency for row in sorted_rows] == [
        "Daily",
        "Weekly",
        "Adhoc",
        "Monthly",
    ]
