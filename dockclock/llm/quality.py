"""A fastText-style quality classifier using learned subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into buckets, each with a small embedding.
A document is represented by the mean of its n-gram embeddings, which a softmax layer maps to a
score. The embeddings and the layer are trained jointly with stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.llm.arrays import (
    iter_text_slices,
    run_start_mask,
    to_utf8_bytes,
    hash_words,
)
from dockclock.llm.frames import bounded_sample
from dockclock.llm.ngrams import (
    Features,
    character_ngrams,
    collect_examples,
    bucket_frequencies,
)

BUCKET_BITS = 16
NGRAM_LENGTHS = range(2, 4)
# Mean pooling cannot detect repetition, so bigrams already seen in the text and bigrams of two
# identical words go to these dedicated buckets instead of their hash buckets.
REPEAT_BUCKET, STUTTER_BUCKET = 0, 1
PAIR_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each embedding gets a tiny fraction of a document's gradient, so it needs a much higher rate.
EMBEDDING_LEARNING_RATE = 50.0
SOFTMAX_LEARNING_RATE = 0.005


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket embeddings, and the softmax layer's weights and biases for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def embed(self, features: Features) -> np.ndarray:
        """Return the mean of a text's n-gram embeddings."""
        buckets, weights = features
        return weights @ self.embeddings.take(buckets, axis=0)

    def probabilities(self, doc_embedding: np.ndarray) -> np.ndarray:
        """Return the softmax probabilities of the two labels."""
        logits = (doc_embedding @ self.output + self.bias).astype(float)
        exp_logits = np.exp(logits - logits.max())
        return exp_logits / exp_logits.sum()


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    *,
    dimensions: int = 8,
    steps: int = 30_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train for ``steps`` SGD steps on the texts of at most ``sample_rows`` labelled ids.

    Labels are sampled before the join, so only the sampled texts are shuffled. Labels other than 0
    and 1, null ids and duplicate rows are ignored. Null text is treated as empty. With no training
    examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.select(id_col, label_col)
        .toDF("id", "label")
        .dropna()
        .filter("label IN (0, 1)")
    )
    sampled_labels = bounded_sample(
        valid_labels, 2 * sample_rows / max(valid_labels.count(), 1), sample_rows
    )
    texts = docs.select(id_col, text_col).toDF("id", "text")
    labelled_texts = texts.join(F.broadcast(sampled_labels.drop("ticket")), "id")
    examples, example_labels = collect_examples(
        bounded_sample(labelled_texts, 1.0, sample_rows), _extract_features
    )
    return _train_sgd(
        examples, [int(label) for label in example_labels], dimensions, steps
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, using the full text as the only input.

    Null text is treated as empty, and rows are scored independently. Empty input returns an empty
    DataFrame.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            doc_embeddings = (
                model.embed(_extract_features(text)) for text in to_utf8_bytes(texts)
            )
            yield pa.array(
                [model.probabilities(embedding)[1] for embedding in doc_embeddings],
                pa.float64(),
            )

    return docs.withColumn("score", score(text_col))


def _extract_features(text: bytes) -> Features:
    return bucket_frequencies(_hash_ngrams(text), BUCKET_BITS)


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    word_hashes = hash_words(text)
    is_repeated_word = word_hashes[:-1] == word_hashes[1:]
    bigram_hashes = np.sort(
        (word_hashes[:-1] * PAIR_MULTIPLIER + word_hashes[1:])[~is_repeated_word]
    )
    buckets = [
        word_hashes >> (64 - BUCKET_BITS),
        np.where(
            run_start_mask(bigram_hashes),
            bigram_hashes >> (64 - BUCKET_BITS),
            REPEAT_BUCKET,
        ),
        np.full(is_repeated_word.sum(), STUTTER_BUCKET),
    ]
    yield np.concatenate(buckets, dtype=np.intp)
    yield from character_ngrams(
        f"\n{text.decode(errors='replace')}\n", NGRAM_LENGTHS, BUCKET_BITS
    )


def _train_sgd(
    examples: list[Features], labels: list[int], dimensions: int, steps: int
) -> QualityModel:
    """Train on one example per step in shuffled epochs, with linear learning rate decay to zero."""
    rng = np.random.default_rng(0)
    output_weights = rng.standard_normal((dimensions, 2), np.float32) / np.float32(
        dimensions**0.5
    )
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    model = QualityModel(embeddings, output_weights, np.zeros(2, np.float32))
    order: list[int] = []
    for step in range(steps if examples else 0):
        order = order or rng.permutation(len(examples)).tolist()
        idx, lr_scale = order.pop(), 1 - step / steps
        buckets, weights = examples[idx]
        doc_embedding = model.embed(examples[idx])
        error = (
            lr_scale * (np.eye(2)[labels[idx]] - model.probabilities(doc_embedding))
        ).astype(np.float32)
        embeddings[buckets] += np.outer(
            weights, EMBEDDING_LEARNING_RATE * (output_weights @ error)
        )
        output_weights += SOFTMAX_LEARNING_RATE * np.outer(doc_embedding, error)
        model.bias[:] += SOFTMAX_LEARNING_RATE * error
    return model
