"""Suggest landing times for loads with no matching scan by fuzzy matching on file name.

Scans are blocked by tenant, exact file size and a time bucket as long as the lookback window. Most
blocks are small enough to compare the load with every scan. For very common file sizes,
``name_search`` finds the nearest names instead. Both strategies return the exact best match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.functions.clock import (
    EPOCH_MONDAY,
    day_bucket,
    elapsed_seconds,
    midnight,
    add_days,
)
from dockclock.functions.paths import basename
from dockclock.operators.ordered import min_before, with_running_aggregates
from dockclock.operators.quantiles import count_by
from dockclock.operators.skew import equi_join, find_hot_keys
from dockclock.quality.name_search import BLOCK_KEY, LOAD_KEY, find_nearest_names
from dockclock.sources.scratch import stage, stage_with_metrics

# Each load's best match is its first candidate in ascending order of these columns.
MATCH_ORDER = ["distance", "landed_at", "file_name"]


def recover_unknown_landings(
    unmatched_loads: DataFrame,
    inventory: DataFrame,
    days: int = 15,
    max_distance: int = 10,
    scans_per_share: int = 500,
) -> DataFrame:
    """Match each load with no landing time to the recent same-size file with the closest name."""
    scans = (
        inventory.filter("file_name IS NOT NULL AND file_size > 0")
        .select("tenant", "file_size", "file_name", "landed_at")
        .withColumn("block", day_bucket("landed_at", days))
    )
    is_hot_block = F.col("n") > scans_per_share
    loads = equi_join(
        _explode_time_blocks(unmatched_loads, days),
        count_by(scans, *BLOCK_KEY),
        BLOCK_KEY,
    )
    loads, metrics = stage_with_metrics(loads, n_busy=F.count_if(is_hot_block))
    candidates = _match_small_blocks(loads.filter(~is_hot_block), scans, max_distance)
    if metrics["n_busy"]:
        hot_loads = loads.filter(is_hot_block)
        hot_scans = stage(
            equi_join(
                scans.distinct(), hot_loads.select(BLOCK_KEY).distinct(), BLOCK_KEY
            )
        )
        matches = stage(
            find_nearest_names(hot_loads, hot_scans, max_distance, scans_per_share)
        )
        candidates = candidates.union(_with_first_landing(matches, hot_scans))
    return (
        candidates.groupBy(LOAD_KEY)
        .agg(F.min(F.struct(*MATCH_ORDER)).alias("best"))
        .selectExpr(
            *LOAD_KEY,
            "best.file_name AS matched_name",
            "best.landed_at",
            "best.distance",
        )
    )


def _explode_time_blocks(unmatched_loads: DataFrame, days: int) -> DataFrame:
    """Emit each eligible load once for each of the two blocks its lookback window overlaps."""
    blocks = F.array(day_bucket("earliest", days), day_bucket("load_end", days))
    return (
        unmatched_loads.filter("load_end IS NOT NULL AND file_size > 0")
        .select(*LOAD_KEY)
        .distinct()
        .withColumn("name", basename("path"))
        .withColumn("earliest", add_days("load_end", -days))
        .withColumn("block", F.explode(blocks))
    )


def _match_small_blocks(
    loads: DataFrame, scans: DataFrame, max_distance: int
) -> DataFrame:
    """Find candidates by pairwise comparison for loads whose block is known to be small."""
    return (
        equi_join(loads, scans, BLOCK_KEY)
        .filter("landed_at BETWEEN earliest AND load_end")
        .withColumn("distance", F.levenshtein("name", "file_name", max_distance))
        .filter("distance >= 0")
        .select(*LOAD_KEY, *MATCH_ORDER)
    )


def _with_first_landing(matches: DataFrame, scans: DataFrame) -> DataFrame:
    """Add each matched name's first landing in the load's window, using a forward as-of join."""
    partition_keys = [*BLOCK_KEY, "file_name"]
    event_time = F.coalesce("earliest", "landed_at")
    events = matches.unionByName(scans, allowMissingColumns=True).withColumns(
        {
            "age": elapsed_seconds(event_time, midnight(EPOCH_MONDAY)),
            "is_load": F.isnotnull("earliest"),
        }
    )
    newest_first = with_running_aggregates(
        events,
        partition_keys,
        ["age", "is_load"],
        find_hot_keys(partition_keys, events),
        soonest=min_before("landed_at"),
    )
    matched_loads = newest_first.filter("is_load").withColumn(
        "landed_at", F.col("soonest")
    )
    return matched_loads.select(*LOAD_KEY, *MATCH_ORDER)
