"""Removing boilerplate: lines that many different sites carry. Only built-in functions are used.

How often a line occurs says little, because one site may repeat its own text endlessly. What marks
boilerplate is its spread, the number of distinct sites. Each task sketches the sites of every line
hash with HyperLogLog, and the sketches merge in the aggregation. Only lines whose estimate is too
near the threshold to trust have their sites counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.llm.frames import (
    add_derived_columns,
    lookup_join,
    salted_lookup_join,
    struct_field_outputs,
    row_key,
    temp_column_name,
)
from dockclock.operators.skew import equi_join
from dockclock.sources.scratch import stage

WHITESPACE_CHARS = " \t\r\f\v"
# Estimates within this many standard errors of the threshold are counted again.
SKETCH_ERROR_FACTOR = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    *,
    keep_first: bool = False,
    sketch_bits: int = 12,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Cut the lines found on ``min_sites`` sites or more, and add ``n_lines`` and ``n_removed``.

    Lines end at a line feed, and are compared without the white space around them. With
    ``keep_first``, the document with the smallest id among a line's carriers keeps it, so that an
    article that many sites copy survives once.

    Blank lines always stay. A null text stays null, and like an empty one has no lines. A null
    site adds nothing to a line's spread, but loses boilerplate like any other. A null id is never
    the first. Repeated rows each come back, and an empty table gives an empty one.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    key = row_key(id_col, text_col)
    lines = stage(_hash_lines(docs, key, text_col, site_col))
    widespread = find_boilerplate_lines(lines, min_sites, sketch_bits)
    judged = salted_lookup_join(
        lines,
        widespread,
        {"line": F.col("line")},
        "doc",
        struct_field_outputs(["n_sites", "first_id"]),
    ).filter("n_sites IS NOT NULL")
    if keep_first:
        judged = judged.filter("(doc.id = first_id) IS NOT TRUE")
    cuts = judged.groupBy("doc").agg(F.collect_set("position").alias("positions"))

    positions = temp_column_name()

    def rewritten(all_lines: Column) -> dict[str, Column]:
        cut = F.col(positions)
        kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), cut)
        shorter = F.array_join(
            F.transform(kept, lambda position: all_lines[position]), "\n"
        )
        return {
            text_col: F.when(cut.isNull(), F.col(text_col)).otherwise(shorter),
            "n_lines": F.when(F.col(text_col) != "", F.size(all_lines))
            .otherwise(0)
            .cast("long"),
            "n_removed": F.coalesce(F.array_size(cut), F.lit(0)).cast("long"),
        }

    marked = lookup_join(
        docs, cuts, {"doc": key}, lambda cut: {positions: cut["positions"]}
    )
    return add_derived_columns(marked, F.split(text_col, "\n"), rewritten).drop(
        positions
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """The hashed lines with enough sites: ``line``, ``first_id``, and ``n_sites`` as decided on."""
    margin = math.ceil(
        min_sites * SKETCH_ERROR_FACTOR * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimated = stage(
        lines.groupBy("line")
        .agg(F.min("doc.id").alias("first_id"), estimate.alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites - margin)
    )
    doubtful = F.col("n_sites") <= min_sites + margin
    recounted = (
        equi_join(
            lines.select("line", "site").distinct(),
            estimated.filter(doubtful),
            ["line"],
        )
        .groupBy("line", "first_id")
        .agg(F.count("site").alias("n_sites"))
    )
    return estimated.filter(~doubtful).union(
        recounted.filter(F.col("n_sites") >= min_sites)
    )


def _hash_lines(
    docs: DataFrame, key: Column, text_col: str, site_col: str
) -> DataFrame:
    site = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col))
    content = F.btrim("content", F.lit(WHITESPACE_CHARS))
    return (
        docs.select(key.alias("doc"), site.alias("site"), F.col(text_col).alias("text"))
        .select(
            "doc",
            "site",
            F.posexplode(F.split("text", "\n")).alias("position", "content"),
        )
        .filter(content != "")
        .select("doc", "site", "position", F.xxhash64(content).alias("line"))
    )
