"""Restate a published month to account for late-arriving inventory rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.keys import FILE_KEY
from dockclock.operators.sieve import BitmapFilter
from dockclock.operators.staging import prepare_inventory
from dockclock.operators.tenants import filter_tenants
from dockclock.plans.fact_build import FactBuild
from dockclock.plans.fact_store import DONE, FactStore
from dockclock.plans.monthly_review import review_folder, write_review
from dockclock.plans.monthly_run import bundle_folder, write_report_bundle
from dockclock.session import run_concurrently
from dockclock.sources import filesystem
from dockclock.sources.scratch import stage, stage_with_metrics
from dockclock.sources.tables import Tables


def restate(
    fact_store: FactStore,
    tables: Tables,
    late_rows: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild facts that late inventory rows may affect; return the files whose metrics changed.

    The inventory in ``tables`` must already contain the late rows. They only determine what to
    rebuild, so applying them twice is safe. The published facts stay readable throughout, and
    rerunning this job is enough to recover from an interruption at any point. Existing report
    tables for the month are rewritten.

    Changes are appended to ``restatements/`` before the facts are replaced, so an interruption in
    between can record a change twice but cannot lose it. A tenant whose lineage has developed a
    cycle since the month was published keeps its published facts.
    """
    spark = tables.spark
    fact_store.require_published()
    fact_store.check_rules(rules)
    scans = prepare_inventory(late_rows, fact_store.period, rules)
    late_scans = stage(scans.select(*FILE_KEY, "file_name", "file_size"))
    completed_tenants = fact_store.status().filter(F.col("status") == DONE)
    affected_tenants = filter_tenants(
        late_scans.select("tenant").distinct(), completed_tenants
    )
    tenants, metrics = stage_with_metrics(affected_tenants, n=F.count("*"))
    old_facts = filter_tenants(fact_store.facts(), tenants)

    build = FactBuild.for_tenants(tenants, tables, fact_store.period, rules)
    affected_paths, _ = run_concurrently(
        spark,
        lambda: stage(_affected_paths(late_scans, old_facts, build.loads)),
        lambda: build.prepare("input_scans", "twins", "job_match", "pattern_match"),
    )
    affected_paths = build.lineage.without_failed(affected_paths)
    rebuilt_facts = stage(build.facts(only_paths=affected_paths))
    file_hash = F.xxhash64(*FILE_KEY)
    affected_filter = BitmapFilter.of(affected_paths, file_hash)
    candidates = affected_filter.passing(old_facts, file_hash)
    unaffected = affected_filter.held_back(old_facts, file_hash)
    changes = stage(
        diff_fact_metrics(
            candidates.join(affected_paths, FILE_KEY, "left_semi"), rebuilt_facts
        )
    )
    fact_store.store.append(f"restatements/{fact_store.partition}", changes)
    if metrics["n"]:
        retained_facts = candidates.join(
            affected_paths, FILE_KEY, "left_anti"
        ).unionByName(unaffected)
        fact_store.replace_tenants(
            tenants, rebuilt_facts.unionByName(retained_facts), rules
        )
    for get_folder, write_reports in (
        (bundle_folder, write_report_bundle),
        (review_folder, write_review),
    ):
        if filesystem.exists(spark, get_folder(fact_store).folder):
            write_reports(fact_store, tables, rules, get_folder(fact_store).has("csv"))
    return changes


def _affected_paths(
    late_scans: DataFrame, facts: DataFrame, loads: DataFrame
) -> DataFrame:
    """Return paths where a late scan matches the file itself, its input, or its name and size."""
    scanned_paths = late_scans.select(*FILE_KEY)
    name_size_keys = late_scans.selectExpr(
        "tenant", "file_name AS source_file_name", "file_size"
    )
    input_matches = _paths_matching_keys(
        facts, scanned_paths.withColumnRenamed("path", "in_path")
    )
    return (
        scanned_paths.union(input_matches)
        .union(_paths_matching_keys(loads, name_size_keys))
        .distinct()
    )


def _paths_matching_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the paths of rows that match any of the keys, prefiltering to reduce the shuffle."""
    key_hash = F.xxhash64(*keys.columns)
    candidates = BitmapFilter.of(keys, key_hash).passing(df, key_hash)
    return candidates.join(keys.distinct(), keys.columns, "left_semi").select(*FILE_KEY)


def diff_fact_metrics(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the paths whose fact count or total hours differ between two versions of the facts."""
    versions = old_facts.selectExpr(
        *FILE_KEY, "turnaround_hours", "false AS is_new"
    ).union(new_facts.selectExpr(*FILE_KEY, "turnaround_hours", "true AS is_new"))
    is_new = F.col("is_new")
    hours = F.col("turnaround_hours")
    return (
        versions.groupBy(*FILE_KEY)
        .agg(
            F.count_if(~is_new).alias("old_facts"),
            F.count_if(is_new).alias("new_facts"),
            F.sum(F.when(~is_new, hours)).alias("old_hours"),
            F.sum(F.when(is_new, hours)).alias("new_hours"),
        )
        .filter("old_facts != new_facts OR old_hours IS DISTINCT FROM new_hours")
    )
