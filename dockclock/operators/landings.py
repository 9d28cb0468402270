"""Resolve each loaded file's landing time from four sources in priority order.

Matches are never deduplicated: a load with several steps or scans gets one row per combination, and
the reports count those rows. ``quality.coverage.fact_fanout`` shows where this fan-out occurs.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.functions.paths import original_file_hash, strip_correction_markers
from dockclock.functions.text import coalesce_with_source
from dockclock.keys import FILE_KEY, INPUT_KEY, OUTPUT_KEY
from dockclock.operators.sieve import BitmapFilter
from dockclock.operators.skew import JoinSpec, left_join_all, equi_join
from dockclock.operators.staging import RAW, SPLIT, zone_twins
from dockclock.sources.scratch import stage

# Landing time sources, most reliable first.
LANDING_SOURCES = ("input", "raw", "twin", "split")

LANDING_COLUMNS = [
    "tenant",
    "path",
    "file_size",
    "source_file_name",
    "map_name",
    "load_end",
    "dataset_id",
    "in_path",
    "input_created_at",
    "raw_created_at",
    "split_created_at",
    "ftp_landed_at",
    "landed_at",
    "landing_source",
]


class Twins(NamedTuple):
    """The output of ``zone_twins``, with a bitmap filter on tenant, file name and size."""

    rows: DataFrame
    names: BitmapFilter


def find_twins(inventory: DataFrame) -> Twins:
    """Find zone twins, prefiltering scans by SPLIT file name and size to reduce the shuffle."""
    key_hash = F.xxhash64("tenant", "file_name", "file_size")
    split_filter = BitmapFilter.of(
        inventory.filter(F.col("zone_name") == SPLIT), key_hash
    )
    twins = stage(zone_twins(split_filter.passing(inventory, key_hash)))
    return Twins(twins, BitmapFilter.of(twins, key_hash, bits_per_key=64))


def load_landings(
    loads: DataFrame,
    producers: DataFrame,
    inventory: DataFrame,
    twins: Twins,
    rules: Rules,
    *extra_joins: JoinSpec,
) -> list[DataFrame]:
    """Join loads to the four landing sources and ``extra_joins``, split as in ``left_join_all``.

    ``producers`` comes from ``match_input_landing``. The highest-priority available source sets
    ``landed_at`` and ``landing_source``; other columns pass through.
    """
    parts = left_join_all(
        match_twin(loads, twins).withColumn(
            "out_path", strip_correction_markers("path", rules)
        ),
        original_file_hash(rules),
        *extra_joins,
        match_raw(inventory, rules),
        match_split(inventory, rules),
        match_lineage(producers),
    )
    time_cols = {source: f"{source}_landed_at" for source in LANDING_SOURCES}
    landing_cols = dict(
        zip(
            ("landed_at", "landing_source"),
            coalesce_with_source(time_cols),
            strict=True,
        )
    )
    return [
        part.withColumns(landing_cols).drop("out_path", *time_cols.values())
        for part in parts
    ]


def match_lineage(steps: DataFrame) -> JoinSpec:
    """Build the join to the steps that wrote the loaded file, or its original if manually corrected."""
    return JoinSpec(steps, OUTPUT_KEY, F.xxhash64(*OUTPUT_KEY))


def match_input_landing(steps: DataFrame, inventory: DataFrame) -> DataFrame:
    """Left-join each step to the scans of its input in any zone.

    Steps are joined to the inventory before the loads. Most loads have no step, so joining on their
    null input paths afterwards would skew them all into one task.
    """
    scans = _select_scans_as("input", inventory, "in_path")
    key_hash = F.xxhash64(*INPUT_KEY)
    return reduce(
        DataFrame.union,
        left_join_all(steps, key_hash, JoinSpec(scans, INPUT_KEY, key_hash)),
    )


def match_raw(inventory: DataFrame, rules: Rules = DEFAULT_RULES) -> JoinSpec:
    """Build the join to the RAW scans of the loaded path itself."""
    return _match_zone(inventory, RAW, rules)


def match_split(inventory: DataFrame, rules: Rules = DEFAULT_RULES) -> JoinSpec:
    """Build the join to the SPLIT scans of the loaded path itself."""
    return _match_zone(inventory, SPLIT, rules)


def match_twin(loads: DataFrame, twins: Twins) -> DataFrame:
    """Add the RAW and FTP landing times of the twin matching the load's source file name and size."""
    twin_landings = twins.rows.selectExpr(
        "tenant",
        "file_name AS source_file_name",
        "file_size",
        "raw_landed_at AS twin_landed_at",
        "ftp_landed_at",
    )
    join_keys = ["tenant", "source_file_name", "file_size"]
    key_hash = F.xxhash64(*join_keys)
    joined = equi_join(
        twins.names.passing(loads, key_hash), twin_landings, join_keys, "left"
    )
    return joined.unionByName(
        twins.names.held_back(loads, key_hash), allowMissingColumns=True
    )


def _match_zone(inventory: DataFrame, zone: str, rules: Rules) -> JoinSpec:
    scans = _select_scans_as(zone, inventory.filter(F.col("zone_name") == zone), "path")
    return JoinSpec(scans, FILE_KEY, original_file_hash(rules))


def _select_scans_as(source: str, inventory: DataFrame, path: str) -> DataFrame:
    scans = inventory.select(*FILE_KEY, "created_at", "landed_at")
    return scans.toDF("tenant", path, f"{source}_created_at", f"{source}_landed_at")
