"""Infer a dataset's delivery schedule from the cadence of its load jobs.

Reruns and delayed loads add noise, so the gaps between run days are not enough. The model also
uses the phase coherence of the run days over weekly, biweekly and monthly cycles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockclock.keys import DATASET_KEY
from dockclock.models.training import (
    Weights,
    assemble_features,
    save_quality_report,
    round_score,
)
from dockclock.operators.catalog import get_unambiguous_schedules
from dockclock.quality.deliveries import INTERVAL_DAYS, run_days
from dockclock.session import run_concurrently
from dockclock.sources.scratch import stage
from dockclock.sources.store import Store

SCHEDULES = list(INTERVAL_DAYS)
CYCLE_LENGTHS_DAYS = (7, 14, 30.44)

# Typical (min, max) gap in days between runs, in SCHEDULES order.
TYPICAL_GAPS = ((1, 3), (4, 9), (10, 18), (19, 40))
N_FEATURES = 4 + len(CYCLE_LENGTHS_DAYS) + len(TYPICAL_GAPS)

# Datasets whose ID is a multiple of this are held out for evaluation.
HOLD_OUT_EVERY = 5


@dataclass(frozen=True)
class ScheduleModel:
    """A multinomial logistic regression that predicts a dataset's schedule from its cadence."""

    weights: Weights

    @classmethod
    def train(cls, features_df: DataFrame) -> ScheduleModel:
        """Train on rows from ``build_cadence_features`` that have a ``known_schedule``."""
        label = F.array_position(F.lit(SCHEDULES), F.col("known_schedule")) - 1
        examples = features_df.withColumn("label", label)
        return cls(
            Weights.classifier(examples, N_FEATURES, len(SCHEDULES), penalty=1e-2)
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``predicted_schedule`` and ``confidence`` to rows from ``build_cadence_features``."""
        max_probability = F.array_max("chances")
        position = F.array_position("chances", max_probability).cast("int")
        return self.weights.with_chances(features_df).select(
            *features_df.columns,
            F.element_at(F.lit(SCHEDULES), position).alias("predicted_schedule"),
            round_score(max_probability).alias("confidence"),
        )

    def save(self, store: Store) -> None:
        """Save the model for later scoring."""
        self.weights.save(store)

    @classmethod
    def load(cls, store: Store) -> ScheduleModel:
        """Load a model written by ``save``."""
        return cls(Weights.load(store))


def build_cadence_features(job_log: DataFrame) -> DataFrame:
    """Compute ``n_run_days`` and the cadence ``features`` for each dataset."""
    previous_run_day = F.lag("run_day").over(
        Window.partitionBy(*DATASET_KEY).orderBy("run_day")
    )
    gap = F.col("gap")
    span = F.sum(gap) + 1
    features = assemble_features(
        F.log(F.count("*")),
        F.log(span),
        F.log1p(F.max(gap)),
        F.log1p(F.sum(gap * gap) / span),
        *(_phase_coherence(days) for days in CYCLE_LENGTHS_DAYS),
        *(
            F.sum(gap * gap.between(*bounds).cast("int")) / span
            for bounds in TYPICAL_GAPS
        ),
    )
    return (
        run_days(job_log)
        .withColumn(
            "gap",
            F.coalesce(F.datediff("run_day", previous_run_day), F.lit(0)).cast("long"),
        )
        .groupBy(*DATASET_KEY)
        .agg(F.count("*").alias("n_run_days"), features)
    )


def _phase_coherence(cycle_days: float) -> Column:
    """Return 1 if all run days share the same phase of the cycle, and near 0 if spread evenly."""
    angle = F.unix_date("run_day") * (math.tau / cycle_days)
    return F.hypot(F.avg(F.cos(angle)), F.avg(F.sin(angle)))


def infer_schedule(job_log: DataFrame, datasets: DataFrame, store: Store) -> DataFrame:
    """Train on the catalog's regular schedules, save the model, and predict for every dataset."""
    known_schedules = get_unambiguous_schedules(datasets).filter(
        F.col("schedule").isin(SCHEDULES)
    )
    features_df = stage(
        build_cadence_features(job_log)
        .join(
            known_schedules.withColumnRenamed("schedule", "known_schedule"),
            DATASET_KEY,
            "left",
        )
        .withColumn("held_out", F.col("dataset_id") % HOLD_OUT_EVERY == 0)
    )
    model = ScheduleModel.train(
        features_df.filter("known_schedule IS NOT NULL AND NOT held_out")
    )
    scored, _ = run_concurrently(
        store.spark,
        lambda: store.write("predictions", model.score(features_df).drop("features")),
        lambda: model.save(store.section("model")),
    )
    save_quality_report(
        store,
        scored.filter("known_schedule IS NOT NULL AND held_out").selectExpr(
            "count(*) AS n_held_out",
            "avg(int(predicted_schedule = known_schedule)) AS accuracy",
        ),
    )
    return scored
