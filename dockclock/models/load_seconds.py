"""Predict load run times for planning load windows.

Log run time is modelled as a linear spline in log file size plus a term for the map type.
Residuals are averaged per tenant and map into a lookup table that is joined to the loads.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.functions.clock import elapsed_seconds, midnight
from dockclock.functions.paths import MAP_SUFFIXES, basename
from dockclock.functions.text import normalize_text
from dockclock.models.training import (
    Weights,
    assemble_features,
    save_quality_report,
    round_score,
)
from dockclock.operators.quantiles import with_cumulative_counts, count_by, twice_median
from dockclock.operators.skew import find_hot_keys
from dockclock.session import run_concurrently
from dockclock.sources.scratch import stage
from dockclock.sources.store import Store

MAP_FILE_KEY = ["tenant", "map_file"]

# Knots in bytes: fixed overhead dominates for small files, throughput for large ones.
SPLINE_KNOTS = (1, 10**5, 10**6, 10**7, 10**8)
N_FEATURES = len(SPLINE_KNOTS) + len(MAP_SUFFIXES)

# Shrinkage: a map's mean residual gets half weight at this many runs.
PRIOR_RUNS = 3
SHORTEST_SECONDS, LONGEST_SECONDS = 1e-5, 1e9


@dataclass(frozen=True)
class RunTimeModel:
    """A regression of log seconds with a residual correction for each known map."""

    curve: Weights
    maps: DataFrame

    @classmethod
    def train(cls, runs: DataFrame) -> RunTimeModel:
        """Train on runs with ``tenant``, ``map_name``, ``file_size`` and ``actual_seconds``."""
        examples = _with_features(runs).withColumn("label", F.log("actual_seconds"))
        curve = Weights.regression(examples, N_FEATURES)
        deviation = F.sum(F.col("label") - curve.output()) / (F.count("*") + PRIOR_RUNS)
        return cls(
            curve,
            stage(examples.groupBy(*MAP_FILE_KEY).agg(deviation.alias("deviation"))),
        )

    def score(self, loads: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``; an unknown or null map gets no residual correction."""
        features_df = _with_features(loads).join(self.maps, MAP_FILE_KEY, "left")
        seconds = F.exp(self.curve.output() + F.coalesce("deviation", F.lit(0.0)))
        clamped = F.least(
            F.greatest(seconds, F.lit(SHORTEST_SECONDS)), F.lit(LONGEST_SECONDS)
        )
        return features_df.select(
            *loads.columns, round_score(clamped).alias("predicted_seconds")
        )

    def save(self, store: Store) -> None:
        """Save the model for later scoring."""
        store.write("maps", self.maps)
        self.curve.save(store)

    @classmethod
    def load(cls, store: Store) -> RunTimeModel:
        """Load a model written by ``save``."""
        return cls(Weights.load(store), store.read("maps"))


def _with_features(loads: DataFrame) -> DataFrame:
    spline_terms = [
        F.greatest(F.log("file_size") - math.log(knot), F.lit(0.0))
        for knot in SPLINE_KNOTS
    ]
    map_type_flags = [F.col("map_file").endswith(suffix) for suffix in MAP_SUFFIXES]
    with_map_file = loads.withColumn(
        "map_file", F.coalesce(basename(normalize_text("map_name")), F.lit(""))
    )
    return with_map_file.select("*", assemble_features(*spline_terms, *map_type_flags))


def get_completed_runs(load_log: DataFrame) -> DataFrame:
    """Return deduplicated load attempts that wrote records, with their ``actual_seconds``."""
    return (
        load_log.filter(
            "file_size > 0 AND records_written > 0 AND load_end > load_start"
        )
        .distinct()
        .withColumn(
            "actual_seconds", elapsed_seconds("load_start", "load_end").cast("double")
        )
        .select(
            "tenant",
            "file_name",
            "map_name",
            "file_size",
            "load_start",
            "actual_seconds",
        )
    )


def predict_load_seconds(runs: DataFrame, split_day: date, store: Store) -> DataFrame:
    """Train on runs started before ``split_day``, save the model, and score later runs.

    The quality report compares the model with a baseline that always predicts the training median.
    """
    is_training = F.col("load_start") < midnight(split_day)
    runs = stage(runs)
    model = RunTimeModel.train(runs.filter(is_training))
    median, scored, _ = run_concurrently(
        store.spark,
        lambda: _median_seconds(runs.filter(is_training)),
        lambda: store.write("predictions", model.score(runs.filter(~is_training))),
        lambda: model.save(store.section("model")),
    )
    save_quality_report(
        store,
        scored.agg(
            F.count("*").alias("n_runs"),
            _mean_absolute_log_error(F.col("predicted_seconds")).alias("model_error"),
            _mean_absolute_log_error(F.lit(median)).alias("baseline_error"),
        ),
    )
    return scored


def _median_seconds(runs: DataFrame) -> float | None:
    counts = count_by(runs, F.lit("all").alias("runs"), "actual_seconds")
    ranked = with_cumulative_counts(
        counts, ["runs"], "actual_seconds", find_hot_keys(["runs"], counts)
    )
    return ranked.agg(twice_median("actual_seconds") / 2).first()[0]


def _mean_absolute_log_error(predicted: Column) -> Column:
    return F.avg(F.abs(F.log(predicted / F.col("actual_seconds"))))
