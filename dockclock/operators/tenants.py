"""Tenant filters and readiness checks based on the tenant registry."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Rules
from dockclock.functions.text import is_in_normalized


def get_active_tenants(tenants: DataFrame) -> DataFrame:
    """Return each distinct ``tenant`` that has an active registry entry."""
    return tenants.filter("active").select("tenant").distinct()


def filter_tenants(frame: DataFrame, selected_tenants: DataFrame) -> DataFrame:
    """Keep the rows of tenants listed in a small table, pruning other tenants' partitions."""
    # Dynamic partition pruning requires a comparison on the other side, even a redundant one.
    return frame.join(
        selected_tenants.select("tenant").filter("tenant >= ''"), "tenant", "left_semi"
    )


def exclude_tenants(frame: DataFrame, excluded_tenants: DataFrame) -> DataFrame:
    """Drop the rows of tenants listed in ``excluded_tenants``."""
    return frame.join(excluded_tenants.select("tenant"), "tenant", "left_anti")


def active_tenants(frame: DataFrame, tenants: DataFrame) -> DataFrame:
    """Keep the rows of tenants that have an active registry entry."""
    return filter_tenants(frame, tenants.filter("active"))


def union_tenants(dfs_by_tenant: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-tenant tables into one, adding a ``tenant`` column."""
    tagged_dfs = (
        df.select(F.lit(name).alias("tenant"), "*")
        for name, df in dfs_by_tenant.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def tenant_readiness(
    tenants: DataFrame, tenant_routines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each active registry entry with its tenant's count of the required procedure."""
    is_required = is_in_normalized("routine_name", [rules.required_routine])
    routine_counts = (
        tenant_routines.filter(
            is_required & is_in_normalized("routine_type", ["PROCEDURE"])
        )
        .groupBy("tenant")
        .agg(F.count("*").alias("routine_count"))
    )
    return (
        tenants.filter("active")
        .select("tenant", "server_name", "database_name")
        .join(routine_counts, "tenant", "left")
        .fillna(0, "routine_count")
    )
