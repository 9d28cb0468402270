"""Shared model utilities: fitted weights, reproducible scores and quality reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from dockclock.sources.schemas import schema_of, small_frame
from dockclock.sources.scratch import stage
from dockclock.sources.store import Store

log = logging.getLogger(__name__)

# Digits beyond this precision depend on the floating-point summation order across tasks.
STABLE_DECIMALS = 6

WEIGHTS_SCHEMA = schema_of(outputs=ArrayType(ArrayType(DoubleType())))


@dataclass(frozen=True)
class Weights:
    """A linear model over the ``features`` array, with an intercept and coefficients per output.

    Fitted with Spark ML. Scoring uses a plain SQL expression, so it stays within Spark's codegen
    and also works on streaming DataFrames.
    """

    outputs: list[list[float]]

    @classmethod
    def regression(cls, examples: DataFrame, n_features: int) -> Weights:
        """Fit a least-squares regression on a numeric ``label``."""
        estimator = LinearRegression(solver="normal", regParam=1e-4)
        model = estimator.fit(_with_prior(examples, n_features, 1))
        return cls._of([model.intercept], [model.coefficients.toArray()])

    @classmethod
    def classifier(
        cls, examples: DataFrame, n_features: int, n_labels: int, penalty: float
    ) -> Weights:
        """Fit a logistic regression on a zero-based ``label``, with one output per label."""
        estimator = LogisticRegression(family="multinomial", regParam=penalty, tol=1e-4)
        model = estimator.fit(_with_prior(examples, n_features, n_labels))
        return cls._of(
            model.interceptVector.toArray(), model.coefficientMatrix.toArray()
        )

    @classmethod
    def _of(cls, intercepts: ArrayLike, coefficients: ArrayLike) -> Weights:
        return cls(
            np.column_stack([intercepts, coefficients]).round(STABLE_DECIMALS).tolist()
        )

    def output(self, output_index: int = 0) -> Column:
        """Return the intercept plus the weighted sum of the features for one output."""
        intercept, *coefficients = self.outputs[output_index]
        terms = (
            f"features[{i}] * {weight!r}D" for i, weight in enumerate(coefficients)
        )
        return F.expr(" + ".join([f"{intercept!r}D", *terms]))

    def with_chances(self, features_df: DataFrame) -> DataFrame:
        """Add ``chances``: the probability of each label."""
        logits_df = features_df.withColumn(
            "sums", F.array(*map(self.output, range(len(self.outputs))))
        )
        softmax = "transform(sums, own -> 1 / aggregate(sums, 0D, (t, s) -> t + exp(s - own)))"
        return logits_df.withColumn("chances", F.expr(softmax)).drop("sums")

    def save(self, store: Store) -> None:
        """Save the weights."""
        store.write(
            "weights", small_frame(store.spark, WEIGHTS_SCHEMA, [(self.outputs,)])
        )

    @classmethod
    def load(cls, store: Store) -> Weights:
        """Load weights written by ``save``."""
        return cls(store.read("weights", WEIGHTS_SCHEMA).first().outputs)


def _with_prior(examples: DataFrame, n_features: int, n_labels: int) -> DataFrame:
    """Add a neutral prior and materialize the examples for the estimator's repeated passes.

    The prior is one row of all-zero features per label. Its effect on real data is negligible, but
    it lets a new installation train before every label has been observed.
    """
    prior = examples.sparkSession.range(0, n_labels, 1, 1).select(
        F.array_repeat(F.lit(0.0), n_features), "id"
    )
    staged = stage(examples.select("features", "label").union(prior))
    return staged.withColumn("features", array_to_vector(F.col("features")))


def assemble_features(*columns: Column) -> Column:
    """Combine numeric and boolean columns into a ``features`` array of doubles."""
    return F.array(*(column.cast("double") for column in columns)).alias("features")


def round_score(score: Column) -> Column:
    """Round a score to a precision that is reproducible across runs."""
    return F.round(score, STABLE_DECIMALS)


def save_quality_report(store: Store, metrics: DataFrame) -> None:
    """Save a single-row metrics DataFrame as ``quality`` and log it."""
    log.info(
        "quality of %s: %s",
        store.folder,
        store.write("quality", metrics).first().asDict(),
    )
