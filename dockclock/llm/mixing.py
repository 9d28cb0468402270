"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 1.4 times its size first contributes one full copy of every document. For
the remaining 0.4, each document gets an inclusion probability proportional to its length, and
documents whose probability reaches 1 are always included. The sample size is fixed at the sum of
the other probabilities, and the documents with the lowest ratio of random odds to inclusion odds
are selected.

The word count of such a sample is random, so several samples are drawn and each source uses the one
closest to its target. To avoid sorting a whole source, a histogram locates the narrow band of ranks
that contains the sample cutoff, and only that band is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockclock.llm.frames import (
    add_derived_columns,
    salted_lookup_join,
    uniform,
    temp_column_name,
)
from dockclock.operators.ordered import (
    group_sum,
    with_sliced_running_aggregates,
    sum_before,
)
from dockclock.operators.skew import equi_join
from dockclock.sources.scratch import stage, stage_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_BANDS = 256


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    *,
    seed: int = 0,
    draws: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    ``weights`` holds the source column and ``weight``. A budget of ``volume`` times the total word
    count is split across sources by weight. Each target is capped at ``max_copies`` times the
    source's word count, and the excess is redistributed to the other sources. Also adds the
    document's ``size`` in words, its source's ``source_size`` and ``target``, and the number of
    words ``taken``. The result is deterministic for the same rows and seed.

    Null is treated as a regular source. A source without a positive weight contributes nothing, and
    multiple weights for one source are summed. Null or empty text has size 0 and only gets full
    copies. Duplicate rows with the same id (null included) and text are all counted and sampled
    together, which may exceed the sample size. Empty input returns an empty DataFrame.
    """
    if volume < 0 or max_copies < 1 or draws < 1:
        raise ValueError(
            "volume must not be negative; max_copies and draws must be at least 1"
        )
    source_key = _source_join_key(source_col)
    doc_stats = F.struct(
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("ticket"),
    )
    doc_sizes = stage(
        docs.select(source_key, doc_stats.alias("doc")).select("source", "doc.*")
    )
    source_weights = weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    plans = stage(
        _build_sampling_plans(
            doc_sizes,
            _compute_source_targets(doc_sizes, source_weights, volume, max_copies),
        )
    )
    plans_with_cutoffs = plans.join(
        _compute_sample_cutoffs(doc_sizes, plans, draws), "source", "left"
    )

    plan_col = temp_column_name()

    def build_output_columns(doc: Column) -> dict[str, Column]:
        plan, size = F.col(plan_col), doc["size"]
        always_included = size > plan["longest_drawn"]
        is_sampled = (
            _rank(size * plan["slope"], doc["ticket"], plan["draw"]) <= plan["cutoff"]
        )
        copies = plan["whole_copies"] + F.when(
            always_included | is_sampled, 1
        ).otherwise(0)
        return {
            "size": size,
            "source_size": plan["source_size"],
            "target": plan["target"],
            "taken": copies * size,
            "copies": copies,
        }

    docs_with_plan = salted_lookup_join(
        docs,
        plans_with_cutoffs,
        {"source": source_key},
        id_col,
        lambda plan: {plan_col: plan},
    )
    return add_derived_columns(docs_with_plan, doc_stats, build_output_columns).drop(
        plan_col
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` to one row per copy, with a 1-based ``copy`` index."""
    return mixed_docs.withColumn(
        "copy", F.explode(F.expr("if(copies > 0, sequence(1, copies), NULL)"))
    )


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(F.col(source_col).alias("name")).distinct()
    with_sort_keys = sources.selectExpr(
        "name", "name IS NULL AS last", "0 AS everything"
    )
    ranked = with_sliced_running_aggregates(
        with_sort_keys, ["everything"], ["last", "name"], rank=sum_before(F.lit(1))
    )
    weight = F.lit([float(weight) for weight in cycle])[F.col("rank") % len(cycle)]
    return ranked.select(F.col("name").alias(source_col), weight.alias("weight"))


def _source_join_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).alias("name")).alias("source")


def _compute_source_targets(
    doc_sizes: DataFrame, source_weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and target: its weight times a shared scale, up to its cap.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. The scale is the
    largest value obtained by capping a prefix of them and splitting the remaining budget among the
    rest.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, metrics = stage_with_metrics(
        source_sizes.join(source_weights, "source", "left"), words=F.sum("source_size")
    )
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    running_totals = with_sliced_running_aggregates(
        sources.filter(weight > 0).withColumns(
            {"everything": F.lit(0), "full_at": cap / weight}
        ),
        ["everything"],
        ["full_at", "source"],
        filled=sum_before(cap),
        weight_filled=sum_before(weight),
        all_weight=group_sum(weight),
    )
    remaining_weight = F.greatest(F.col("all_weight") - F.col("weight_filled"), weight)
    remaining_words = float(volume * (metrics["words"] or 0)) - F.col("filled")
    (scale,) = running_totals.agg(F.max(remaining_words / remaining_weight)).first()
    target = F.when(weight > 0, F.least(cap, weight * (scale or 0.0))).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"))


def _build_sampling_plans(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's number of full copies and the sampling parameters for the remainder.

    A document of up to ``longest_drawn`` words is included with probability ``slope * size``;
    longer documents are always included. The slope is found by water-filling over the distinct
    sizes, like the scale in ``_compute_source_targets``.
    """
    whole_copies = F.floor(F.try_divide("target", "source_size")).cast("int")
    targets = targets.withColumn("whole_copies", F.coalesce(whole_copies, F.lit(0)))
    remainder = F.expr("target - whole_copies * source_size")
    size_window = Window.partitionBy("source").orderBy("size")
    size_histogram = (
        doc_sizes.filter("size > 0")
        .groupBy("source", "size")
        .count()
        .join(targets.filter(remainder > 0), "source")
        .withColumns(
            {
                "n_drawn": F.sum("count").over(size_window),
                "words": F.expr("sum(count * size)").over(size_window),
                "squares": F.expr("sum(double(count) * size * size)").over(size_window),
            }
        )
    )
    words_to_sample = remainder - F.expr("source_size - words")
    slope = words_to_sample / F.col("squares")
    candidate_plan = F.struct(
        slope.alias("slope"),
        F.col("size").alias("longest_drawn"),
        (slope * F.col("words")).alias("sum_of_inclusions"),
        words_to_sample.alias("wanted_words"),
        F.greatest(F.ceil(F.sqrt("n_drawn")), F.lit(MIN_BANDS)).alias("n_bands"),
    )
    best_plans = size_histogram.groupBy("source").agg(
        F.max(candidate_plan).alias("design")
    )
    return targets.join(best_plans.select("source", "design.*"), "source", "left")


def _rank(inclusion_prob: Column, doc_hash: Column, draw: Column) -> Column:
    """Return the Pareto ranking value ``q``, mapped to ``q / (1 + q)`` to lie between 0 and 1."""
    u = uniform(doc_hash, draw)
    inclusion_prob = F.least(inclusion_prob, F.lit(1.0))
    odds_ratio = F.try_divide(u / (1 - u) * (1 - inclusion_prob), inclusion_prob)
    return 1 - 1 / (1 + odds_ratio)


def _compute_sample_cutoffs(
    doc_sizes: DataFrame, plans: DataFrame, draws: int
) -> DataFrame:
    """Return the best ``draw`` and its inclusive rank ``cutoff`` for each sampled source."""

    def rank_documents(plans_with_draws: DataFrame) -> DataFrame:
        rank = _rank(F.expr("size * slope"), F.col("ticket"), F.col("draw"))
        return (
            equi_join(doc_sizes, plans_with_draws, ["source"])
            .filter("size BETWEEN 1 AND longest_drawn")
            .withColumn("rank", rank)
            .withColumn("band", F.expr("floor(rank * n_bands)"))
        )

    active_plans = plans.filter("sum_of_inclusions > 0")
    # The fractional part of the sample size sets the proportion of draws that round it up.
    candidate_draws = active_plans.withColumn(
        "draw", F.explode(F.lit(list(range(draws))))
    ).withColumn(
        "sample_size",
        F.expr(f"greatest(floor(sum_of_inclusions + (draw + 0.5D) / {draws}), 1)"),
    )
    band_window = Window.partitionBy("source", "draw").orderBy("band")
    cutoff_bands = (
        rank_documents(candidate_draws)
        .groupBy("source", "draw", "band", "sample_size", "wanted_words")
        .agg(F.count("*").alias("n"), F.sum("size").alias("words"))
        .withColumn("surplus", F.sum("n").over(band_window) - F.col("sample_size"))
        .withColumn(
            "sample_words",
            F.sum("words").over(band_window) - F.expr("words / n * surplus"),
        )
        .filter("surplus >= 0 AND surplus < n AND sample_words < 2 * wanted_words")
    )
    draw_sort_key = F.expr(
        "struct(abs(sample_words - wanted_words), draw, band AS last_band, surplus)"
    )
    best_draws = cutoff_bands.groupBy("source").agg(F.min(draw_sort_key).alias("best"))
    rank_desc_window = Window.partitionBy("source").orderBy(F.desc("rank"))
    return (
        rank_documents(
            stage(active_plans.join(best_draws.select("source", "best.*"), "source"))
        )
        .filter("band = last_band")
        .withColumn("n_after", F.row_number().over(rank_desc_window) - 1)
        .filter("n_after = surplus")
        .selectExpr("source", "draw", "rank AS cutoff")
    )
