"""Match wildcard names against substrings of paths without a cross join.

A name's *core* is the ``%``-delimited segment shared by the fewest other names. Its *anchor* is a
short literal substring of the core, and its *layout* records the positions of the anchor and the
single-character wildcards. Wherever a path contains an anchor, each layout for that anchor is
applied: the surrounding substring is extracted and the wildcard positions are masked. The result
equals a name's core exactly when the core matches there, so an equi-join finds the candidates.

Names from the same feed differ in dates and serial numbers but share a layout. A path therefore
yields only a few join keys however many names are similar, and no match is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.functions.text import remove_substrings
from dockclock.functions.wildcards import (
    matches_regex,
    to_regex,
    replace_classes_with_wildcard,
)
from dockclock.operators.sieve import prefilter_by_keys
from dockclock.operators.skew import equi_join, tiled_join
from dockclock.sources.scratch import stage, stage_with_metrics

# Anchor widths in bytes. Each name uses the widest that fits; 0 is for wildcard-only names.
ANCHOR_WIDTHS = [0, 1, 2, 4, 8]
# ``tested_on`` is what a name is verified against once its core matches: nothing, the substring
# matched by the core, or the whole path.
CORE_KEY = ["tenant", "core", "tested_on"]
# Cores shared by more than this many names are joined to their candidates with a tiled join.
TILE_ROWS = 100


def find_smallest_matching_path(names: DataFrame, paths: DataFrame) -> DataFrame:
    """For each ``(tenant, name)``, return the tenant's smallest ``path`` that contains a match.

    Unmatched names are omitted.
    """
    return (
        build_candidate_pairs(names, paths)
        .filter(F.isnull("regex") | matches_regex("tested", "regex"))
        .groupBy("tenant", "name")
        .agg(F.min("path").alias("path"))
    )


def build_candidate_pairs(names: DataFrame, paths: DataFrame) -> DataFrame:
    """Pair each name with each distinct ``tested`` candidate and the smallest path producing it."""
    patterns, metrics = stage_with_metrics(
        _with_layouts(_with_cores(names.select("tenant", "name").dropna().distinct())),
        widths=F.collect_set(F.length("anchor")),
        n_crowded=F.count_if("crowded"),
    )
    layouts = patterns.select(
        "tenant", "anchor", "lead", "span", "blanks", "tested_on"
    ).distinct()
    start = F.expr("length(string(substring(binary(path), 1, last_byte))) - lead + 1")
    masked = F.aggregate(
        "blanks", "cut", lambda acc, pos: F.overlay(acc, F.lit("_"), pos)
    )
    tested = F.expr(
        "CASE tested_on WHEN 'path' THEN path WHEN 'cut' THEN cut END AS tested"
    )
    substrings = (
        _extract_candidate_anchors(
            paths.select("tenant", "path"), patterns, metrics["widths"]
        )
        .join(layouts, ["tenant", "anchor"])
        .withColumn(
            "cut", F.substring("path", F.greatest(start, F.lit(1)), F.col("span"))
        )
        .filter("length(cut) = span")
        .select(
            "tenant",
            F.coalesce(masked, F.lit("")).alias("core"),
            "tested_on",
            tested,
            "path",
        )
    )
    candidates = (
        prefilter_by_keys(substrings, patterns, CORE_KEY)
        .groupBy(*CORE_KEY, "tested")
        .agg(F.min("path").alias("path"))
    )
    keyed_names = patterns.select(*CORE_KEY, "name", "regex", "crowded")
    regular_names = keyed_names.filter("NOT crowded")
    hot_names = keyed_names.filter("crowded")
    if not metrics["n_crowded"]:
        return candidates.join(regular_names, CORE_KEY)
    candidates = stage(candidates)
    return candidates.join(regular_names, CORE_KEY).unionByName(
        tiled_join(hot_names, candidates, CORE_KEY, TILE_ROWS)
    )


def _with_cores(names: DataFrame) -> DataFrame:
    """Select each name's rarest segment as its core, breaking ties by most literal characters."""
    segments = F.filter(
        F.split(replace_classes_with_wildcard("name"), "%"),
        lambda segment: remove_substrings(segment, "_") != "",
    )
    exploded = names.withColumn(
        "core", F.explode_outer(F.array_distinct(segments))
    ).fillna("")
    with_counts = equi_join(
        exploded, exploded.groupBy("tenant", "core").count(), ["tenant", "core"]
    )
    rarest = F.min(F.struct("count", -F.length(remove_substrings("core", "_")), "core"))
    return with_counts.groupBy("tenant", "name").agg(
        rarest["core"].alias("core"), (rarest["count"] > TILE_ROWS).alias("crowded")
    )


def _with_layouts(names: DataFrame) -> DataFrame:
    """Add each name's anchor and layout, plus a ``regex`` if a core match is not sufficient."""
    width = F.array_max(
        F.filter(F.lit(ANCHOR_WIDTHS), lambda w: w <= F.octet_length("run"))
    )
    positions = F.sequence(F.lit(1), F.length("core"))
    tested_on = (
        F.when(replace_classes_with_wildcard("name") != F.col("core"), "path")
        .when(F.col("name").contains("["), "cut")
        .otherwise("nothing")
    )
    contains_regex = to_regex(F.format_string("%%%s%%", "name"))
    return names.withColumn("run", _most_literal_piece(F.split("core", "_"))).select(
        *names.columns,
        F.substring(F.col("run").cast("binary"), -width, width).alias("anchor"),
        F.expr("position(run, core) + length(run) - 1 AS lead"),
        F.length("core").alias("span"),
        F.filter(positions, lambda pos: F.substring("core", pos, 1) == "_").alias(
            "blanks"
        ),
        tested_on.alias("tested_on"),
        F.when(tested_on != "nothing", contains_regex).alias("regex"),
    )


def _most_literal_piece(segments: Column) -> Column:
    def with_literal_length(segment: Column) -> Column:
        return F.struct(
            F.length(remove_substrings(segment, "_")), segment.alias("text")
        )

    return F.coalesce(
        F.array_max(F.transform(segments, with_literal_length))["text"], F.lit("")
    )


def _extract_candidate_anchors(
    paths: DataFrame, patterns: DataFrame, widths: list[int]
) -> DataFrame:
    """Extract the n-grams of each path that may be anchors, prefiltered before any shuffle.

    N-grams are sliced from bytes, because indexing a string by character requires a linear scan.
    """
    last_bytes = F.expr(
        "sequence(width, if(width = 0, 0, greatest(length(bytes), width)))"
    )
    ngrams = (
        paths.withColumn("bytes", F.col("path").cast("binary"))
        .withColumn("width", F.explode(F.lit(sorted(widths)).cast("array<int>")))
        .withColumn("last_byte", F.explode(last_bytes))
        .withColumn("anchor", F.expr("substring(bytes, last_byte - width + 1, width)"))
        .select("tenant", "anchor", "path", "last_byte")
    )
    return prefilter_by_keys(ngrams, patterns, ["tenant", "anchor"])
