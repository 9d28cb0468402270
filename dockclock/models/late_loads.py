"""Predict, at arrival time, the probability that a file will miss a one-day SLA.

Lateness depends mostly on the feed and the time of the week. Historical late rates come from
per-folder and per-tenant tables joined to the files, so there is no limit on cardinality. A
logistic regression combines these rates with the arrival time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.flow.backlog import (
    get_load_clearing_events,
    get_raw_arrivals,
    with_first_cleared_at,
)
from dockclock.functions.clock import count_hour_boundaries, midnight
from dockclock.functions.figures import sla_breach_hours
from dockclock.functions.paths import parent_folder
from dockclock.models.training import (
    Weights,
    assemble_features,
    save_quality_report,
    round_score,
)
from dockclock.operators.ordered import with_sliced_running_aggregates, sum_before
from dockclock.session import run_concurrently
from dockclock.sources.scratch import stage
from dockclock.sources.store import Store

TARGET_DAYS = 1
FOLDER_KEY = ["tenant", "folder"]

# Smoothing weight: a folder's late rate outweighs its tenant's above this many files.
PRIOR_FILES = 4
HOURS_PER_SHIFT = 6
SHIFTS_PER_WEEK = 28
N_FEATURES = 2 + SHIFTS_PER_WEEK


@dataclass(frozen=True)
class LateRiskModel:
    """Total and late file counts per folder, and the logistic regression that uses them."""

    folders: DataFrame
    weights: Weights

    @classmethod
    def train(cls, files: DataFrame) -> LateRiskModel:
        """Train on files with ``tenant``, ``path``, ``arrived_at`` and ``late``."""
        label = F.col("late").cast("int")
        folder_counts = stage(
            files.groupBy("tenant", parent_folder("path").alias("folder")).agg(
                F.count("*").alias("folder_files"), F.sum(label).alias("folder_late")
            )
        )
        # Exclude each file from its own folder's counts, as at scoring time, to avoid leakage.
        leave_one_out = _with_historical_counts(files, folder_counts).withColumns(
            {
                "folder_files": F.col("folder_files") - 1,
                "folder_late": F.col("folder_late") - label,
            }
        )
        examples = leave_one_out.select(_build_features(), label.alias("label"))
        return cls(
            folder_counts,
            Weights.classifier(examples, N_FEATURES, n_labels=2, penalty=2e-3),
        )

    def score(self, files: DataFrame) -> DataFrame:
        """Add ``risk`` to files with ``tenant``, ``path`` and ``arrived_at``."""
        features_df = _with_historical_counts(files, self.folders).select(
            *files.columns, _build_features()
        )
        risk = round_score(F.col("chances")[1]).alias("risk")
        return self.weights.with_chances(features_df).select(*files.columns, risk)

    def save(self, store: Store) -> None:
        """Save the model for later scoring."""
        store.write("folders", self.folders)
        self.weights.save(store)

    @classmethod
    def load(cls, store: Store) -> LateRiskModel:
        """Load a model written by ``save``."""
        return cls(store.read("folders"), Weights.load(store))


def _with_historical_counts(files: DataFrame, folder_counts: DataFrame) -> DataFrame:
    tenant_rates = folder_counts.groupBy("tenant").agg(
        ((F.sum("folder_late") + 1) / (F.sum("folder_files") + 2)).alias("tenant_rate")
    )
    shift = F.expr(
        f"(weekday(arrived_at) * 24 + hour(arrived_at)) div {HOURS_PER_SHIFT}"
    )
    return (
        files.withColumns({"folder": parent_folder("path"), "shift": shift})
        .join(folder_counts, FOLDER_KEY, "left")
        .join(tenant_rates, "tenant", "left")
        .fillna({"folder_files": 0, "folder_late": 0, "tenant_rate": 0.5})
    )


def _build_features() -> Column:
    tenant_rate = F.col("tenant_rate")
    folder_rate = (F.col("folder_late") + tenant_rate * PRIOR_FILES) / (
        F.col("folder_files") + PRIOR_FILES
    )
    log_odds = [F.log(rate / (1 - rate)) for rate in (folder_rate, tenant_rate)]
    return assemble_features(
        *log_odds, *(F.expr(f"shift = {shift}") for shift in range(SHIFTS_PER_WEEK))
    )


def get_loaded_files(
    file_inventory: DataFrame, load_log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return loaded RAW files with their arrival time, finish time and ``late`` flag."""
    arrivals = get_raw_arrivals(file_inventory, rules)
    files = with_first_cleared_at(arrivals, get_load_clearing_events(load_log, rules))
    is_late = count_hour_boundaries("arrived_at", "cleared_at") >= sla_breach_hours(
        TARGET_DAYS
    )
    return files.filter(F.isnotnull("cleared_at")).select(
        "tenant",
        "path",
        "arrived_at",
        is_late.alias("late"),
        F.expr("cleared_at AS finished_at"),
    )


def predict_late_loads(files: DataFrame, split_day: date, store: Store) -> DataFrame:
    """Train on outcomes known before ``split_day``, save the model, and score later arrivals."""
    files, cutoff = stage(files), midnight(split_day)
    model = LateRiskModel.train(
        files.filter(F.greatest("arrived_at", "finished_at") < cutoff)
    )
    holdout = files.filter(F.col("arrived_at") >= cutoff).drop("finished_at")
    scored, _ = run_concurrently(
        store.spark,
        lambda: store.write("predictions", model.score(holdout)),
        lambda: model.save(store.section("model")),
    )
    save_quality_report(store, area_under_roc(scored))
    return scored


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability a late file outscores an on-time one; ties count half."""
    counts_by_risk = scored.groupBy(F.lit("all").alias("files"), "risk").agg(
        F.count_if("late").cast("double").alias("late"),
        F.count_if(~F.col("late")).cast("double").alias("punctual"),
    )
    ranked = with_sliced_running_aggregates(
        counts_by_risk, ["files"], ["risk"], below=sum_before("punctual")
    )
    pair_counts = ranked.withColumn("wins", F.expr("late * (below + punctual / 2)"))
    return pair_counts.agg(
        F.sum(F.col("late") + F.col("punctual")).cast("long").alias("n_files"),
        F.try_divide(F.sum("wins"), F.sum("late") * F.sum("punctual")).alias(
            "area_under_roc"
        ),
    )
