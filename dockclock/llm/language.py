"""Two-stage language identification: predict the family, then the language within it.

Related languages differ in only a few features, which carry little weight in a single model over
all languages. One set of linear SVMs therefore predicts the family, and each family has its own
one-vs-one SVMs for its languages. All of them use hashed character n-grams of the full text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.llm.arrays import iter_text_slices, to_utf8_bytes
from dockclock.llm.frames import (
    add_derived_columns,
    bounded_sample,
    struct_field_outputs,
)
from dockclock.llm.ngrams import (
    Features,
    character_ngrams,
    collect_examples,
    bucket_frequencies,
)
from dockclock.session import collect_bounded

UNDETERMINED = "und"
BUCKET_BITS = 14
NGRAM_LENGTHS = range(1, 5)

SVM_PENALTY = 10.0
SVM_TOLERANCE = 0.02
SVM_MAX_EPOCHS = 50
# Scaled so that a text exactly on an SVM's margin gets a pairwise confidence of 98%.
SCORE_SCALE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per class pair. Each is a column of ``weights``, with the first class positive."""

    n_classes: int
    weights: np.ndarray

    @classmethod
    def fit(cls, examples_by_class: list[list[Features]]) -> OneVsOneClassifier:
        svm_weights = [_fit_svm(*pair) for pair in combinations(examples_by_class, 2)]
        weights = np.array(svm_weights, np.float32).reshape(-1, 1 << BUCKET_BITS)
        return cls(len(examples_by_class), np.ascontiguousarray(weights.T))

    def decide(self, features: Features) -> tuple[int, float]:
        """Return the class with the most pairwise votes and its lowest pairwise confidence."""
        if self.n_classes == 1:
            return 0, 1.0
        buckets, values = features
        margins = [[] for _ in range(self.n_classes)]
        decisions = (values @ self.weights.take(buckets, axis=0)).tolist()
        for (a, b), margin in zip(combinations(margins, 2), decisions, strict=True):
            a.append(margin)
            b.append(-margin)
        scores = [
            (sum(margin > 0 for margin in class_margins), min(class_margins))
            for class_margins in margins
        ]
        best_class = scores.index(max(scores))
        return best_class, (1 + math.tanh(SCORE_SCALE * scores[best_class][1] / 2)) / 2


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, a family classifier, and one language classifier per family."""

    families: list[list[str]]
    between: OneVsOneClassifier
    within: list[OneVsOneClassifier]

    def identify(self, text: bytes) -> tuple[str, float]:
        """Return the predicted language and the product of both stages' confidences."""
        if not self.families or not any(
            map(str.isalpha, text.decode(errors="replace"))
        ):
            return UNDETERMINED, 0.0
        features = _extract_features(text)
        family, family_confidence = self.between.decide(features)
        language, confidence = self.within[family].decide(features)
        return self.families[family][language], family_confidence * confidence


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, str] | None = None,
    sample_rows: int = 4000,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``sample_rows`` distinct labelled texts, balanced across languages.

    ``families`` maps each language to its family; an unmapped language forms its own family. If
    it is not given, families are inferred by clustering the languages' n-gram profiles. Rows with
    a null language or no letters in their text are ignored. If no rows remain, the model has no
    languages.
    """
    labelled = (
        docs.select(text_col, F.col(lang_col).cast("string"))
        .toDF("text", "label")
        .dropna()
    )
    labelled = labelled.filter(F.col("text").rlike(r"\p{L}"))
    counts = dict(
        collect_bounded(labelled.groupBy("label").count(), sample_rows, "languages")
    )
    examples: dict[str, list[Features]] = {}
    if counts:
        fractions = [sample_rows / len(counts) / n for n in counts.values()]
        fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[
            F.col("label")
        ]
        sample = bounded_sample(labelled, fraction, sample_rows)
        for features, language in zip(
            *collect_examples(sample, _extract_features), strict=True
        ):
            examples.setdefault(language, []).append(features)

    grouped = (
        _cluster_languages(examples)
        if families is None
        else _group_by_family(sorted(examples), families)
    )
    family_examples = [
        [row for language in family for row in examples[language]] for family in grouped
    ]
    language_classifiers = [
        OneVsOneClassifier.fit([examples[language] for language in family])
        for family in grouped
    ]
    return LanguageModel(
        grouped, OneVsOneClassifier.fit(family_examples), language_classifiers
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and a confidence ``score`` between 0 and 1.

    Predictions use the full text and no other column. If the text is null or has no letters, or
    the model has no languages, the result is ``und`` with score 0. Ties go to the name that sorts
    first. Rows are processed independently, and empty input gives empty output.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for texts in iter_text_slices(batches):
            yield pa.array(map(model.identify, to_utf8_bytes(texts)), result_type)

    # Stop Spark from duplicating the UDF into filters on its result, using a second Python worker.
    nondeterministic_udf = identify_udf.asNondeterministic()
    return add_derived_columns(
        docs,
        nondeterministic_udf(text_col),
        struct_field_outputs(["lang_pred", "score"]),
    )


def _extract_features(text: bytes) -> Features:
    """Return square roots of n-gram frequencies: a unit vector in which rare n-grams keep weight."""
    normalized = f" {text.decode(errors='replace').lower()} ".replace("\n", " ")
    buckets, weights = bucket_frequencies(
        character_ngrams(normalized, NGRAM_LENGTHS, BUCKET_BITS), BUCKET_BITS
    )
    return buckets, np.sqrt(weights)


def _fit_svm(positives: list[Features], negatives: list[Features]) -> np.ndarray:
    """Fit a linear SVM with hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    rows = [
        (*row, sign)
        for sign, examples in ((1.0, positives), (-1.0, negatives))
        for row in examples
    ]
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(SVM_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(rows)):
            buckets, values, sign = rows[row]
            neg_gradient = 1 - sign * float(values @ weights.take(buckets))
            if step := min(max(neg_gradient, -duals[row]), SVM_PENALTY - duals[row]):
                duals[row] += step
                weights[buckets] += step * sign * values
                max_step = max(max_step, abs(step))
        if max_step < SVM_TOLERANCE:
            break
    return weights


def _group_by_family(
    languages: list[str], families: Mapping[str, str]
) -> list[list[str]]:
    grouped: dict[str | tuple[str], list[str]] = {}
    for language in languages:
        grouped.setdefault(families.get(language, (language,)), []).append(language)
    return list(grouped.values())


def _cluster_languages(examples: Mapping[str, list[Features]]) -> list[list[str]]:
    """Cluster ``n`` languages into about ``sqrt(n)`` families using complete linkage."""
    languages = sorted(examples)
    profiles = np.zeros((len(languages), 1 << BUCKET_BITS))
    for profile, language in zip(profiles, languages, strict=True):
        for buckets, values in examples[language]:
            profile[buckets] += values
        profile /= np.linalg.norm(profile)
    similarity = profiles @ profiles.T
    np.fill_diagonal(similarity, -np.inf)
    families = {i: [language] for i, language in enumerate(languages)}
    while len(families) > round(math.sqrt(len(languages))):
        a, b = np.unravel_index(similarity.argmax(), similarity.shape)
        families[a] += families.pop(b)
        similarity[a] = similarity[:, a] = np.minimum(similarity[a], similarity[b])
        similarity[b] = similarity[:, b] = -np.inf
    return sorted(map(sorted, families.values()))
