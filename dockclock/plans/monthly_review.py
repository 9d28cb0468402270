"""Build the monthly review tables from a month's stored facts, without reading the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.operators.tenants import active_tenants
from dockclock.plans.fact_store import FactStore
from dockclock.plans.stored_reports import MonthlyAggregates
from dockclock.quality.catalog_gaps import unknown_frequency_maps
from dockclock.sources.scratch import scratch_scope
from dockclock.sources.store import Store
from dockclock.sources.tables import Tables

REVIEW_REPORTS = (
    "compliance_totals",
    "target_what_if",
    "raw_summary",
    "ola_misses",
    "misses_by_map",
    "slowest_files",
    "coverage_counts",
)


def review_folder(stored: FactStore) -> Store:
    """Return the storage location of a month's review tables."""
    period = stored.period
    return stored.store.section(f"reports/review_{period.first_day}_{period.last_day}")


def write_review(
    stored: FactStore,
    tables: Tables,
    rules: Rules = DEFAULT_RULES,
    also_csv: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite the review tables and return them as stored. The month must be published."""
    tables.check("tenants", "ola", "maps")
    stored.require_published()
    facts = active_tenants(stored.facts(), tables["tenants"])
    with scratch_scope():
        aggregates = MonthlyAggregates(facts, tables["ola"], stored.period, rules)
        gap_reports = {
            "unknown_frequency_maps": unknown_frequency_maps(
                aggregates.facts, tables["maps"]
            )
        }
        return review_folder(stored).write_all(
            aggregates.reports(REVIEW_REPORTS) | gap_reports, also_csv
        )
