"""Generate named reports from a published month's stored facts.

This module does not read the logs, the catalog or the registry. Targets are reloaded on every run,
so a changed target takes effect without rebuilding the facts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from dockclock.config import DEFAULT_RULES, Period, Rules
from dockclock.operators.counting import to_fact_counts
from dockclock.plans.fact_store import FactStore
from dockclock.quality.coverage import coverage_counts
from dockclock.reports import pivots, review, rollup, summaries, targets
from dockclock.session import computed_once
from dockclock.sources.scratch import stage
from dockclock.sources.store import Store

ROW_LABELS = ("tenant", "frequency", "frequency_state")


class MonthlyAggregates:
    """A month's facts and OLA targets, with cached aggregates shared across reports."""

    def __init__(self, facts: DataFrame, ola: DataFrame, period: Period, rules: Rules):
        self.facts = to_fact_counts(facts)
        self.ola = ola
        self.period = period
        self.rules = rules

    @computed_once
    def counts(self) -> DataFrame:
        """Fact counts per tenant, frequency and hour."""
        return stage(summaries.hour_counts(self.facts))

    @computed_once
    def summary(self) -> DataFrame:
        """Count, mean and median per tenant and frequency."""
        return stage(summaries.frequency_summary(self.counts))

    @computed_once
    def frequencies(self) -> list[str]:
        """Frequency names used as pivot columns."""
        return pivots.frequency_names(self.summary)

    def reports(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Build the requested ``REPORTS``, keyed by name."""
        return {name: REPORTS[name](self) for name in names}


REPORTS: dict[str, Callable[[MonthlyAggregates], DataFrame]] = {
    "frequency_summary": lambda m: summaries.order_by_frequency(m.summary),
    "raw_summary": lambda m: summaries.order_by_frequency(
        summaries.raw_summary(m.counts)
    ),
    "ola_summary": lambda m: targets.ola_summary(m.counts, m.ola, m.rules),
    "tenant_rollup": lambda m: rollup.tenant_rollup(m.summary, m.ola, m.period),
    "pivot_both": lambda m: pivots.pivot(m.summary, m.frequencies, pivots.BOTH),
    "pivot_mean": lambda m: pivots.pivot(m.summary, m.frequencies, pivots.MEAN),
    "pivot_median": lambda m: pivots.pivot(m.summary, m.frequencies, pivots.MEDIAN),
    "compliance_totals": lambda m: targets.compliance_totals(m.counts, m.ola, m.rules),
    "target_what_if": lambda m: targets.target_what_if(m.counts),
    "ola_misses": lambda m: targets.ola_misses(m.facts, m.ola, m.rules),
    "misses_by_map": lambda m: targets.misses_by_map(m.facts, m.ola, m.rules),
    "rank_facts": lambda m: targets.rank_facts(m.facts, m.ola, m.rules),
    "slowest_files": lambda m: review.slowest_files(m.facts),
    "coverage_counts": lambda m: coverage_counts(m.facts),
}


def stored_reports(
    store: Store,
    period: Period,
    names: Iterable[str],
    ola: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Build the named reports for a stored period. Raise if it is missing or unpublished."""
    fact_store = FactStore(store, period)
    fact_store.require_published()
    return MonthlyAggregates(fact_store.facts(), ola, period, rules).reports(names)


def unpivot_report_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot reports to one row per non-null metric: report, row labels, measure and amount."""

    def unpivot_report(name: str, df: DataFrame) -> DataFrame:
        missing_labels = {
            label: F.lit(None).cast("string")
            for label in set(ROW_LABELS) - {*df.columns}
        }
        metrics = [
            F.col(field.name).cast("double").alias(field.name)
            for field in df.drop("sort_order").schema
            if isinstance(field.dataType, NumericType)
        ]
        labels = [F.lit(name).alias("report"), *ROW_LABELS]
        return df.withColumns(missing_labels).unpivot(
            labels, metrics, "measure", "amount"
        )

    all_metrics = reduce(
        DataFrame.union, (unpivot_report(*report) for report in reports.items())
    )
    return all_metrics.filter(F.isnotnull("amount"))
