"""Tests for edge cases in the summary and trend reports."""

from datetime import date
from decimal import Decimal as D

from dockclock.operators.counting import with_unit_count
from dockclock.reports.summaries import frequency_summary, hour_counts, monthly_trend
from tests.support import row_counts, create_dataframe, create_input_table

FACT_SCHEMA = "tenant string, frequency string, turnaround_hours long"
SUMMARY_SCHEMA = (
    "tenant string, frequency string, n_files long, "
    "mean_days decimal(18,4), median_days decimal(18,4)"
)


def create_counted_dataframe(spark, schema, rows):
    return with_unit_count(create_dataframe(spark, schema, rows))


def create_ola_targets(spark, *targets):
    return create_input_table(
        spark, "ola", [dict(frequency=name, target_days=days) for name, days in targets]
    )


def test_means_and_medians_are_truncated_toward_zero(spark):
    facts_df = create_counted_dataframe(
        spark, FACT_SCHEMA, [("A", "daily", -3), ("A", "Daily", -4), ("A", "DAILY", 0)]
    )
    expected = [("A", "Daily", 2, D("-0.1250"), D("-0.1250"))]
    assert list(row_counts(frequency_summary(hour_counts(facts_df)))) == expected


def test_trend_compares_only_consecutive_months(spark):
    rows = [("A", "Daily", 24 * month, date(2024, month, 1)) for month in (1, 2, 4)]
    trend_df = monthly_trend(
        create_counted_dataframe(spark, FACT_SCHEMA + ", period_start date", rows)
    )
    changes = {
        start.month: change
        for start, change in row_counts(trend_df, "period_start", "median_change")
    }
    assert changes == {1: None, 2: 1, 4: None}
