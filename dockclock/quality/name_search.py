"""Find each load's nearest file names by edit distance in blocks too large to compare pairwise.

Names within one edit are found with an equi-join. For loads that remain unmatched, the distance
threshold ``k`` increases in steps. Each scanned name is split into ``k + 1`` segments. Any ``k``
edits leave at least one segment intact and near its original position, so an equi-join on segments
finds the candidates. This works well for names with a long random part, such as a hexadecimal id.

Names from numbered feeds share too many segments, so they use a branch-and-bound search over
*masked* names, in which several digits map to the same character. Masking never increases the edit
distance, so if a masked name is farther away than the best match so far, all names in its group can
be pruned. With every digit masked, one comparison prunes a whole feed; finer masks then prune most
of the rest. Each load uses the strategy with fewer candidate pairs. Both strategies are exact.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from string import digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockclock.operators.quantiles import count_by
from dockclock.operators.skew import equi_join, tiled_join
from dockclock.sources.scratch import stage, stage_with_metrics

LOAD_KEY = ["tenant", "path", "file_size", "load_end"]
BLOCK_KEY = ["tenant", "file_size", "block"]
SEARCH_COLUMNS = [*LOAD_KEY, "block", "name", "earliest"]
BRANCH_KEY = [*BLOCK_KEY, "branch"]
LENGTH_KEY = [*BLOCK_KEY, "length"]
SEGMENT_KEY = [*BLOCK_KEY, "segment"]
DISTANCE_STEP = 3

# Replacements for the digits 0-9 at each level. Each mask refines the previous mask's groups.
DIGIT_MASKS = ("0000000000", "0101010101", "0123012301", digits)


def find_nearest_names(
    loads: DataFrame, scans: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return every ``file_name`` at each load's minimum ``distance``, up to ``max_distance``.

    Only files that landed between the load's ``earliest`` and ``load_end`` are considered. That
    window must cover the start or the end of each block in which the load is listed.
    """
    searches = loads.select(*SEARCH_COLUMNS, F.lit(max_distance).alias("allowed"))
    matches = _match_within_one_edit(searches, scans)
    unmatched, metrics = stage_with_metrics(
        searches.join(matches, LOAD_KEY, "left_anti"), n=F.count("*")
    )
    if metrics["n"]:
        segment_matches, unselective = _match_by_segments(
            unmatched, scans, max_distance, tile_rows
        )
        branch_matches = _search_branches(
            _with_initial_distance_bound(unselective, scans), scans, tile_rows
        )
        matches = reduce(
            DataFrame.unionByName, [matches, *segment_matches, branch_matches]
        )
    return matches.selectExpr(
        *LOAD_KEY, "block", "earliest", "branch AS file_name", "bound AS distance"
    )


def _match_within_one_edit(searches: DataFrame, scans: DataFrame) -> DataFrame:
    names = _group_scans(scans, F.col("file_name").alias("child"))
    pairs = equi_join(
        _with_deletion_variants(searches, "name"),
        _with_deletion_variants(names, "child"),
        [*BLOCK_KEY, "variant"],
    )
    one_edit_cols = {"allowed": F.expr("least(allowed, 1)"), "blurred": F.col("name")}
    return _prune_candidates(pairs.withColumns(one_edit_cols)).distinct()


def _match_by_segments(
    searches: DataFrame, scans: DataFrame, max_distance: int, tile_rows: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the segment matches per threshold and the searches with too many candidate pairs."""
    layouts = stage(_build_segment_layouts(scans))
    names = _group_scans(scans, F.col("file_name").alias("child"))
    names = equi_join(
        names.withColumn("length", F.length("child")), layouts, LENGTH_KEY
    )
    pattern_counts = layouts.groupBy(BLOCK_KEY).agg(F.sum("n_shapes").alias("n_shapes"))
    matches, unselective = [], [searches.limit(0)]
    for k in sorted(range(max_distance, 1, -DISTANCE_STEP)):
        segment_index = stage(_with_segments(names, "child", k, shifts="array(0)"))
        probes = stage(
            equi_join(
                _build_probe_segments(searches, layouts, k),
                count_by(segment_index, *SEGMENT_KEY),
                SEGMENT_KEY,
            )
        )
        unselective_keys = stage(
            probes.select(*LOAD_KEY, "n")
            .union(
                equi_join(searches, pattern_counts, BLOCK_KEY).selectExpr(
                    *LOAD_KEY, "-n_shapes"
                )
            )
            .groupBy(LOAD_KEY)
            .agg(F.sum("n").alias("extra_pairs"))
            .filter("extra_pairs > 0")
            .select(LOAD_KEY)
        )
        unselective.append(searches.join(unselective_keys, LOAD_KEY, "left_semi"))

        selective_probes = probes.join(unselective_keys, LOAD_KEY, "left_anti")
        selective_probes = selective_probes.selectExpr(
            *SEARCH_COLUMNS, "segment", f"{k} AS allowed", "name AS blurred"
        )
        candidates = segment_index.select(*SEGMENT_KEY, "child", "first", "last")
        matches.append(
            _prune_candidates(
                tiled_join(selective_probes, candidates, SEGMENT_KEY, tile_rows)
            ).distinct()
        )
        processed_keys = unselective_keys.union(matches[-1].select(LOAD_KEY))
        searches, metrics = stage_with_metrics(
            searches.join(processed_keys, LOAD_KEY, "left_anti"), n=F.count("*")
        )
        if not metrics["n"]:
            break
    return matches, reduce(DataFrame.unionByName, unselective)


def _build_probe_segments(searches: DataFrame, layouts: DataFrame, k: int) -> DataFrame:
    """Generate the segments that a name within ``k`` edits could share with each load's name.

    At least one intact segment has no more edits on either side than it has segments on that side
    (Li et al., 2011), which bounds how far it can shift.
    """
    search_layouts = equi_join(searches, layouts, BLOCK_KEY).withColumn(
        "gap", F.expr("len(name) - length")
    )
    shifts = (
        f"sequence(greatest(-part, gap - {k} + part), least(part, gap + {k} - part))"
    )
    probes = _with_segments(
        search_layouts.filter(f"abs(gap) <= {k}"), "name", k, shifts
    )
    return probes.select(*SEARCH_COLUMNS, "segment")


def _build_segment_layouts(scans: DataFrame) -> DataFrame:
    """Compute the masked pattern count (``n_shapes``) and ``variety`` per block and name length.

    ``variety`` is the cumulative character entropy by position. Segments get an equal share of it,
    so a prefix or suffix common to all names does not form a segment of its own.
    """
    names = scans.select(
        *BLOCK_KEY, "file_name", F.length("file_name").alias("length")
    ).distinct()
    chars = names.select(
        *LENGTH_KEY, F.posexplode(F.split("file_name", "")).alias("at", "letter")
    )
    entropy = F.expr("ln(pow(sum(n), 2) / sum(pow(n, 2))) + 0.001 AS surprise")
    cumulative_entropy = F.sum("surprise").over(
        Window.partitionBy(LENGTH_KEY).orderBy("at")
    )
    entropy_profiles = (
        count_by(chars, *LENGTH_KEY, "at", "letter")
        .groupBy(*LENGTH_KEY, "at")
        .agg(entropy)
        .withColumn("so_far", cumulative_entropy)
        .groupBy(LENGTH_KEY)
        .agg(F.sort_array(F.collect_list("so_far")).alias("variety"))
    )
    pattern_count = F.count_distinct(_mask_digits("file_name", DIGIT_MASKS[0])).alias(
        "n_shapes"
    )
    return (
        names.groupBy(LENGTH_KEY).agg(pattern_count).join(entropy_profiles, LENGTH_KEY)
    )


def _with_segments(rows: DataFrame, name: str, k: int, shifts: str) -> DataFrame:
    """Explode each name into its layout's ``k + 1`` hashed segments, once per shift."""

    def boundary_sql(part: str) -> str:
        entropy_cutoff = f"array_max(variety) * (({part}) / {k + 1})"
        return f"least(size(filter(variety, so_far -> so_far <= {entropy_cutoff})), length)"

    segment_sql = f"substring({name}, greatest(start + shift, 0) + 1, stop - start)"
    return (
        rows.withColumn("part", F.explode(F.lit(list(range(k + 1)))))
        .withColumns(
            {
                "start": F.expr(boundary_sql("part")),
                "stop": F.expr(boundary_sql("part + 1")),
            }
        )
        .withColumn("shift", F.explode(F.expr(shifts)))
        .withColumn("segment", F.expr(f"xxhash64(length, part, {segment_sql})"))
        .drop("variety")
    )


def _with_initial_distance_bound(searches: DataFrame, scans: DataFrame) -> DataFrame:
    """Tighten each load's ``allowed`` distance by evaluating one candidate per shared prefix."""
    prefix_groups = _group_scans(_with_prefix_hashes(scans, "file_name"), "branch")
    pairs = equi_join(_with_prefix_hashes(searches, "name"), prefix_groups, BRANCH_KEY)
    return stage(_tighten_distance_bound(searches, _evaluate_candidates(pairs)))


def _search_branches(
    searches: DataFrame, scans: DataFrame, tile_rows: int
) -> DataFrame:
    """Run the branch-and-bound search, refining from whole blocks to individual names."""
    frontier = searches.withColumn("branch", _mask_digits("name", None))
    for coarse_mask, fine_mask in pairwise([None, *DIGIT_MASKS]):
        branch = _mask_digits("file_name", coarse_mask)
        child = _mask_digits("file_name", fine_mask)
        children = stage(
            _group_scans(scans, branch.alias("branch"), child.alias("child"))
        )
        probes = frontier.select(
            *SEARCH_COLUMNS,
            "allowed",
            "branch",
            _mask_digits("name", fine_mask).alias("blurred"),
        )
        frontier = _prune_candidates(
            tiled_join(probes, children, BRANCH_KEY, tile_rows)
        )
    return frontier


def _prune_candidates(pairs: DataFrame) -> DataFrame:
    """Keep the (load, scan group) pairs that could still contain a nearest name."""
    bounded = pairs.withColumn("bound", F.expr("levenshtein(blurred, child, allowed)"))
    evaluated = _evaluate_candidates(bounded.filter("bound >= 0"))
    candidates = stage(
        evaluated.selectExpr(*SEARCH_COLUMNS, "child AS branch", "bound", "allowed")
    )
    return _tighten_distance_bound(candidates, candidates).filter("bound <= allowed")


def _evaluate_candidates(pairs: DataFrame) -> DataFrame:
    """Keep pairs with a scan in the time window and cap ``allowed`` at one such scan's distance."""
    sample_name = "if(first.landed_at >= earliest, first, last).file_name"
    # levenshtein returns -1 above its threshold, which pmod maps back to the threshold.
    upper_bound = F.expr(
        f"pmod(levenshtein(name, {sample_name}, allowed), allowed + 1)"
    )
    in_window = pairs.filter(
        "last.landed_at >= earliest AND first.landed_at <= load_end"
    )
    return in_window.withColumn("allowed", upper_bound)


def _tighten_distance_bound(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Cap each row's ``allowed`` distance at the minimum across its load's candidates."""
    min_bounds = candidates.groupBy(LOAD_KEY).agg(F.min("allowed").alias("reached"))
    joined = equi_join(rows, min_bounds, LOAD_KEY, "left")
    return joined.withColumn("allowed", F.least("allowed", "reached")).drop("reached")


def _group_scans(scans: DataFrame, *keys: Column | str) -> DataFrame:
    """Group scans by block and ``keys``, keeping the ``first`` and ``last`` by landing time."""
    scan = F.struct("landed_at", "file_name")
    return scans.groupBy(*BLOCK_KEY, *keys).agg(
        F.min(scan).alias("first"), F.max(scan).alias("last")
    )


def _mask_digits(name: str, mask: str | None) -> Column:
    """Apply a digit mask to the name. With no mask (the root level), return an empty string."""
    return F.translate(name, digits, mask) if mask else F.lit("")


def _with_deletion_variants(rows: DataFrame, name: str) -> DataFrame:
    """Emit hashes of the name and its one-character deletions. Names one edit apart share one."""
    variant = F.overlay(name, F.lit(""), F.col("cut") + 1, 1)
    return (
        _explode_cut_positions(rows, name)
        .withColumn("variant", F.xxhash64(variant))
        .drop("cut")
    )


def _with_prefix_hashes(rows: DataFrame, name: str) -> DataFrame:
    return _explode_cut_positions(rows, name).withColumn(
        "branch", F.xxhash64(F.left(name, "cut"))
    )


def _explode_cut_positions(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(name))))
