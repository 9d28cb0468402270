"""Build the dataset catalog and look up a load's delivery schedule by step, job or file pattern."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.config import Rules
from dockclock.functions.paths import (
    file_stem,
    logged_map_key,
    map_key,
    original_file_hash,
)
from dockclock.functions.text import normalize_text
from dockclock.functions.wildcards import literal_prefix, matches_regex, to_regex
from dockclock.keys import DATASET_KEY, FILE_KEY
from dockclock.operators.quantiles import count_by
from dockclock.operators.skew import JoinSpec, equi_join, join_in_groups
from dockclock.sources.scratch import stage

# In catalog patterns, either wildcard matches any sequence of characters.
MULTI_CHAR_WILDCARDS = "%*"

# Sources of a load's schedule, highest precedence first.
SCHEDULE_SOURCES = ("step", "job", "pattern")

# The index columns used to match an entry to loads.
MATCH_COLUMNS = ("tenant", "map_key", "file_ext", "prefix", "regex")
MAP_JOIN_KEY = ["tenant", "map_key"]
MAPPED_FILE_KEY = [*MAP_JOIN_KEY, "path"]
LOAD_ID = "load_id"

CATALOG_COLUMNS = [
    "tenant",
    "dataset_id",
    "schedule",
    "dataset_name",
    "detail_id",
    "detail_name",
    "file_pattern",
    "file_ext",
    "map_id",
    "map_name",
    "map_folder",
    "server_name",
    "database_name",
    "table_name",
    "adv_tracking",
]


def build_dataset_catalog(
    datasets: DataFrame, dataset_details: DataFrame, maps: DataFrame
) -> DataFrame:
    """Return one row per dataset, file type, and active map that loads that file type."""
    return (
        datasets.join(dataset_details, DATASET_KEY)
        .join(maps.filter("active"), ["tenant", "detail_id"])
        .select(*CATALOG_COLUMNS)
    )


def get_dataset_schedules(catalog: DataFrame) -> DataFrame:
    """Deduplicate each dataset's schedules, null included, keeping the spelling that sorts first."""
    return (
        catalog.groupBy(
            "tenant", "dataset_id", normalize_text("schedule").alias("schedule_key")
        )
        .agg(F.min(F.rtrim("schedule")).alias("schedule"))
        .drop("schedule_key")
    )


def get_unambiguous_schedules(datasets: DataFrame) -> DataFrame:
    """Return the normalized schedule of each dataset whose non-null schedules all agree."""
    schedule = normalize_text("schedule")
    return (
        datasets.filter(F.isnotnull("dataset_id"))
        .groupBy("tenant", "dataset_id")
        .agg(F.min(schedule).alias("schedule"), F.max(schedule).alias("rival"))
        .filter(F.col("schedule") == F.col("rival"))
        .drop("rival")
    )


def build_catalog_index(
    catalog: DataFrame,
    payload_columns: Sequence[str] = ("dataset_id", "map_id", "schedule"),
) -> DataFrame:
    """Index catalog entries for matching, with map keys and patterns converted to regexes.

    ``payload_columns`` lists the columns that an entry adds to the loads it matches.
    """
    pattern = normalize_text("file_pattern")
    return stage(
        catalog.select(
            "tenant",
            *payload_columns,
            map_key("map_name").alias("map_key"),
            normalize_text("file_ext").alias("file_ext"),
            literal_prefix(pattern, MULTI_CHAR_WILDCARDS).alias("prefix"),
            to_regex(pattern, MULTI_CHAR_WILDCARDS).alias("regex"),
        )
    )


def with_map_key(loads: DataFrame) -> DataFrame:
    """Add ``map_key``, the join key used to look up each load's map."""
    return loads.withColumn("map_key", logged_map_key("map_name"))


def find_matching_entries(loads: DataFrame, index: DataFrame) -> DataFrame:
    """Pair each loaded ``MAPPED_FILE_KEY`` with every ``entry`` of its map matching the file name.

    ``entry`` is a struct of the payload columns. The pattern's literal prefix is part of the join
    key. A file's prefix is extracted once per distinct prefix length under its map, so the cost
    does not grow with the number of entries that share the map.
    """
    return _join_candidate_entries(
        with_map_key(loads).select(MAPPED_FILE_KEY).distinct(), index
    )


def _join_candidate_entries(files: DataFrame, index: DataFrame) -> DataFrame:
    entry = F.struct(*(name for name in index.columns if name not in MATCH_COLUMNS))
    prefix_spec = F.struct("file_ext", F.length("prefix").alias("length"))
    entries = index.dropna(subset=["map_key", "regex"]).select(
        *MAP_JOIN_KEY, "prefix", "regex", prefix_spec.alias("cut"), entry.alias("entry")
    )
    return (
        files.join(entries.select(*MAP_JOIN_KEY, "cut").distinct(), MAP_JOIN_KEY)
        .withColumn("stem", file_stem("path", "cut.file_ext"))
        .withColumn("prefix", F.left("stem", "cut.length"))
        .join(entries, [*MAP_JOIN_KEY, "cut", "prefix"])
        .filter(matches_regex("stem", "regex"))
        .select(*files.columns, "entry")
    )


def match_catalog(loads: DataFrame, index: DataFrame, how: str = "inner") -> DataFrame:
    """Join loads to the result of ``find_matching_entries``, adding ``entry``."""
    matched = equi_join(
        with_map_key(loads), find_matching_entries(loads, index), MAPPED_FILE_KEY, how
    )
    return matched.drop("map_key")


def schedule_via_lineage(steps: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add ``step_dataset``, the dataset a step ran for, and its ``step_schedule``."""
    return steps.join(_prefix_schedule_columns("step", schedules), DATASET_KEY, "left")


def job_schedules(jobs: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each job's loaded path with its ``job_dataset`` and ``job_schedule``."""
    return jobs.join(
        _prefix_schedule_columns("job", schedules), DATASET_KEY, "left"
    ).drop("dataset_id")


def _prefix_schedule_columns(source: str, schedules: DataFrame) -> DataFrame:
    prefixed_columns = (
        f"dataset_id AS {source}_dataset",
        f"schedule AS {source}_schedule",
    )
    return schedules.selectExpr(*DATASET_KEY, *prefixed_columns)


def schedule_via_jobs(jobs: DataFrame, schedules: DataFrame, rules: Rules) -> JoinSpec:
    """Build a join spec that adds the ``job_schedule`` of each job that loaded the same path."""
    schedule_lookup = stage(job_schedules(jobs, schedules).drop("job_dataset"))
    return JoinSpec(schedule_lookup, FILE_KEY, original_file_hash(rules))


def schedule_via_pattern(loads: DataFrame, index: DataFrame, rules: Rules) -> JoinSpec:
    """Build a join spec on ``LOAD_ID`` that adds each matching entry's ``pattern_schedule``."""
    matches = _join_candidate_entries(
        with_map_key(loads).select(LOAD_ID, *MAPPED_FILE_KEY), index
    )
    schedule = F.col("entry.schedule").alias("pattern_schedule")
    schedule_lookup = stage(
        matches.select(LOAD_ID, original_file_hash(rules).alias("original"), schedule)
    )
    return JoinSpec(schedule_lookup, [LOAD_ID], F.col("original"))


def count_via_pattern(
    loads: DataFrame, index: DataFrame, rules: Rules, has_hot_keys: bool
) -> DataFrame:
    """Add ``pattern_dataset`` and ``pattern_schedule``, counting duplicate entries in ``n``.

    ``loads`` must include ``GROUP_COLUMN``. The result stays partitioned by it unless
    ``has_hot_keys`` indicates skewed paths.
    """
    entry_counts = count_by(index, *MATCH_COLUMNS, "dataset_id", "schedule")
    if has_hot_keys:
        matched = match_catalog(loads, entry_counts, "left")
    else:
        join_spec = JoinSpec(
            find_matching_entries(loads, entry_counts),
            MAPPED_FILE_KEY,
            original_file_hash(rules),
        )
        matched = join_in_groups(with_map_key(loads), join_spec)
    return matched.selectExpr(
        *loads.columns,
        "entry.dataset_id AS pattern_dataset",
        "entry.schedule AS pattern_schedule",
        "coalesce(entry.n, 1) AS n",
    )
