"""Pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)`` applied to the previous stage's full output.
All but the last return the ``documents`` schema; extra input columns are ignored.
Empty input produces empty output. Null and duplicate handling is documented per stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockclock.llm.language import fit_language_model, identify_language
from dockclock.llm.lines import remove_boilerplate
from dockclock.llm.mixing import WORD_PATTERN, explode_copies
from dockclock.llm.queries import read, standard_mix, with_tokens
from dockclock.llm.simhash import drop_near_duplicates
from dockclock.sources.scratch import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# 50% confidence in both family and language scores 0.25, so scores below this are ambiguous.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no labelled language, and fill null ``lang`` with the prediction.

    Texts that are null or have no letters are always dropped. Without labels, only those are.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    accepted = identify_language(docs, model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines shared by 5+ sources only in their first document, and recompute ``n_chars``.

    Documents left with no words by the removal are dropped. Null texts and duplicates pass through.
    """
    cleaned = remove_boilerplate(
        docs.select(DOCUMENT_COLUMNS), min_sites=5, keep_first=True
    )
    filtered = cleaned.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return filtered.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per SimHash cluster; duplicates and wordless texts also cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source mix weights, preserving ids. Null counts as a source."""
    return explode_copies(standard_mix(docs.select(DOCUMENT_COLUMNS))).select(
        DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token ids per input row, with digests of the ids and the decoded text."""
    return with_tokens(docs.select(DOCUMENT_COLUMNS)).select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        "ids_sha256",
        "decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_dedup", keep_one_per_group),
    ("source_mix", mix_to_weights),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared folder as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
