"""Diagnose lineage gaps: unlogged outputs, unscanned folders and inconsistent path formats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.functions.paths import (
    canonical_path,
    extension,
    join_path,
    parent_folder,
    strip_correction_markers,
)
from dockclock.functions.text import normalize_text
from dockclock.keys import FILE_KEY
from dockclock.operators.staging import load_attempts, processing_steps
from dockclock.sources.tables import Tables


def steps_missing_output(
    step_log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return processing steps that logged an input but no output."""
    return processing_steps(step_log, rules).filter(
        F.isnotnull("in_name") & F.isnull("out_name")
    )


def count_by_function(steps: DataFrame) -> DataFrame:
    """Count steps per tenant and normalized function name."""
    function_name = normalize_text("function_name").alias("function_name")
    return steps.groupBy("tenant", function_name).agg(F.count("*").alias("n_steps"))


def untracked_loads(
    load_log: DataFrame, file_inventory: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize loaded files missing from the inventory by tenant, folder and file type."""
    loaded = load_attempts(load_log, rules).select(
        *FILE_KEY, F.lit(True).alias("is_load")
    )
    scanned = file_inventory.select(
        "tenant", canonical_path("path", rules), F.lit(False)
    )
    files = (
        loaded.union(scanned)
        .groupBy(*FILE_KEY)
        .agg(
            F.bool_or("is_load").alias("loaded"),
            F.bool_and("is_load").alias("untracked"),
        )
        .filter("loaded")
    )
    return (
        files.groupBy(
            "tenant",
            parent_folder("path").alias("folder"),
            extension("path").alias("file_ext"),
        )
        .agg(
            F.count("*").alias("n_files"),
            F.count_if("untracked").alias("n_untracked"),
            F.min(F.when(F.col("untracked"), F.col("path"))).alias("example_path"),
        )
        .filter("n_untracked > 0")
    )


def untraced_fixed_files(
    loads: DataFrame,
    steps: DataFrame,
    inventory: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find manually fixed files whose original is not a logged output, and add its landing time."""
    join_keys = ["tenant", "original_path"]
    fixed_files = (
        loads.filter(F.col("path").contains(rules.fixed_suffix.lower()))
        .groupBy(*FILE_KEY)
        .agg(F.min("load_end").alias("load_end"))
        .withColumn("original_path", strip_correction_markers("path", rules))
    )
    step_outputs = steps.selectExpr("tenant", "out_path AS original_path").distinct()
    first_landings = inventory.groupBy(
        "tenant", F.col("path").alias("original_path")
    ).agg(F.min("landed_at").alias("original_landed_at"))
    return (
        fixed_files.join(step_outputs, join_keys, "left_anti")
        .join(first_landings, join_keys, "left")
        .select(*FILE_KEY, "original_path", "original_landed_at", "load_end")
    )


def path_spellings(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count paths by prefix type and files with multiple path variants, per log and tenant."""
    path_exprs = {
        "file_inventory": F.col("path"),
        "load_log": F.col("file_name"),
        "step_log": join_path("in_folder", "in_name"),
        "job_log": join_path("log_folder", "loaded_file"),
    }
    logged_paths = reduce(
        DataFrame.union,
        (
            tables[name].select(
                F.lit(name).alias("log_name"), "tenant", path.alias("spelling")
            )
            for name, path in path_exprs.items()
        ),
    )
    on_drive = _starts_with_any("spelling", [alias for alias, _ in rules.path_aliases])
    on_share = _starts_with_any("spelling", [share for _, share in rules.path_aliases])
    prefix_conditions = {
        "n_drive": on_drive,
        "n_share": on_share,
        "n_other": ~(on_drive | on_share),
    }
    files = (
        logged_paths.filter(F.isnotnull("spelling"))
        .groupBy("log_name", "tenant", canonical_path("spelling", rules))
        .agg(
            (F.min("spelling") != F.max("spelling")).alias("ambiguous"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in prefix_conditions.items()
            ),
        )
    )
    return files.groupBy("log_name", "tenant").agg(
        *(F.sum(name).alias(name) for name in prefix_conditions),
        F.count("*").alias("n_files"),
        F.count_if("ambiguous").alias("n_ambiguous"),
    )


def _starts_with_any(col_name: str, prefixes: list[str]) -> Column:
    conditions = (
        F.lower(F.substring(col_name, 1, len(prefix))) == prefix.lower()
        for prefix in prefixes
    )
    return reduce(lambda acc, condition: acc | condition, conditions, F.lit(False))
