"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

The SQL constants are DuckDB reference implementations of some of these queries.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockclock.llm import bpe
from dockclock.llm.embeddings import find_near_duplicate_vectors
from dockclock.llm.language import fit_language_model, identify_language
from dockclock.llm.lines import remove_boilerplate
from dockclock.llm.mixing import cyclic_weights, mix_sources
from dockclock.llm.pages import extract_main_text
from dockclock.llm.quality import fit_quality_model, score_quality
from dockclock.llm.search import top_inner_products
from dockclock.llm.simhash import find_near_duplicate_groups
from dockclock.llm.substrings import remove_repeated_passages
from dockclock.llm.vectors import is_finite

VOCABULARY_FILE = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3

TEXT_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, position, line,
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, position)
    WHERE text != ''
), boilerplate AS (
    SELECT content, true AS cut FROM lines WHERE content != ''
    GROUP BY content HAVING count(DISTINCT source) >= 5
), rewritten AS (
    SELECT doc_id, count(*) AS n_lines, count(cut) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (cut IS NULL), '') AS kept
    FROM lines LEFT JOIN boilerplate USING (content) GROUP BY doc_id
)
SELECT doc_id, source, coalesce(kept, text) AS text,
    coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rewritten USING (doc_id)
"""

WORDS_WITHOUT_REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, position, word
    FROM documents,
        unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) WITH ORDINALITY AS w(word, position)
), windows AS (
    SELECT *, count(*) OVER ahead = 50 AS whole, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS
        (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, position, word,
        whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated
    FROM windows
), covered AS (
    SELECT *,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

TOP_INNER_PRODUCTS_SQL = """
WITH rounded AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.vector, d.vector)::BIGINT AS score
    FROM rounded q JOIN rounded d ON q.vec_id != d.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    cleaned = remove_boilerplate(read(spark, data_dir, "documents"), min_sites=5)
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_removed")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component within its label, at cosine 0.93."""
    components = find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), 0.93, label_col="label"
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return counts and a hash of what remains."""
    deduped = remove_repeated_passages(read(spark, data_dir, "documents"), window=50)
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``standard_mix`` takes from each document."""
    mixed = standard_mix(read(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 3, 1, 2, a 150% word budget and at most two copies."""
    return mix_sources(docs, cyclic_weights(docs, (3, 1, 2)), volume=1.5, max_copies=2)


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches by inner product for each vector whose id is divisible by 20.

    Components are first quantised in steps of 1/64.
    """
    finite = read(spark, data_dir, "embeddings").filter(is_finite("embedding"))
    quantised = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * 64)
    )
    data = finite.select("vec_id", quantised.alias("embedding"))
    top_matches = top_inner_products(data.filter("vec_id % 20 = 0"), data, k=20)
    return top_matches.withColumnRenamed("match_id", "vec_id")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and component (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(
        read(spark, data_dir, "documents"), 3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of them from training."""
    docs = read(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    predictions = identify_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(docs, read(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized = with_tokens(read(spark, data_dir, "documents"))
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode with the word-level vocabulary, read from ``TOKENIZER_DIR`` by default."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.Vocabulary(os.path.join(vocabulary_dir, VOCABULARY_FILE))
    return bpe.encode_and_decode(docs, vocabulary).withColumns(
        {
            "ids_sha256": F.sha2("token_ids", 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
