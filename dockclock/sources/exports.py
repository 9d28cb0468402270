"""Combine per-tenant exports into a single table.

Each export is a ``tenant=<name>`` directory of JSON Lines files without a tenant column. Characters
that are invalid in directory names are percent-encoded, as in Spark's partitioned writes.
"""

from __future__ import annotations

import logging
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from dockclock.operators.tenants import get_active_tenants
from dockclock.session import SPARK_ERRORS, run_concurrently
from dockclock.sources import filesystem
from dockclock.sources.schemas import SCHEMAS, empty_frame, small_frame
from dockclock.sources.store import Store
from dockclock.sources.tables import FAILURE_SCHEMA, READ, SOURCE_FAILURES

log = logging.getLogger(__name__)

FOLDER_PREFIX = "tenant="
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
READ_FAILURE = "FAILED_READ_FILE"


def combine_exports(
    folder: str, name: str, tenants: DataFrame, store: Store
) -> DataFrame:
    """Write the active tenants' exports of input table ``name`` as one table and return it.

    An export that is missing or not fully readable contributes no rows and is recorded in
    ``source_failures/<name>``, so downstream runs mark the tenant as failed. All exports are read
    in a single scan. If that fails, each is read individually to identify the unreadable ones.
    """
    spark = store.spark
    export_dirs = {
        _parse_tenant_folder(dir_name): dir_name
        for dir_name in filesystem.list_children(spark, folder)
        if dir_name.startswith(FOLDER_PREFIX)
    }
    active_tenants = sorted(
        row.tenant for row in get_active_tenants(tenants).toLocalIterator()
    )
    errors = {
        tenant: "missing" for tenant in active_tenants if tenant not in export_dirs
    }
    read = partial(_read_exports, spark, folder, name)

    def write_valid_exports() -> DataFrame:
        valid_dirs = [
            export_dirs[tenant] for tenant in active_tenants if tenant not in errors
        ]
        return store.write_by_tenant(f"{name}.parquet", read(valid_dirs))

    def validate_export(tenant: str) -> None:
        try:
            read([export_dirs[tenant]]).write.format("noop").mode("overwrite").save()
        except SPARK_ERRORS as error:
            if READ_FAILURE not in str(error):
                raise
            errors[tenant] = "unreadable"

    try:
        combined_df = write_valid_exports()
    except SPARK_ERRORS:
        run_concurrently(
            spark,
            *(
                partial(validate_export, tenant)
                for tenant in export_dirs.keys() & active_tenants
            ),
        )
        combined_df = write_valid_exports()
    failures = [
        (tenant, READ, f"the export of {name} is {reason}")
        for tenant, reason in errors.items()
    ]
    for tenant, _, error in failures:
        log.warning("%s: %s", tenant, error)
    store.write(
        f"{SOURCE_FAILURES}/{name}", small_frame(spark, FAILURE_SCHEMA, failures)
    )
    return combined_df


def _parse_tenant_folder(dir_name: str) -> str:
    tenant = unquote(dir_name.removeprefix(FOLDER_PREFIX))
    return "" if tenant == DEFAULT_PARTITION_NAME else tenant


def _read_exports(
    spark: SparkSession, folder: str, name: str, children: list[str]
) -> DataFrame:
    schema = SCHEMAS[name]
    if not children:
        return empty_frame(spark, schema)
    reader = spark.read.schema(schema).options(basePath=folder, mode="FAILFAST")
    return reader.json([f"{folder}/{dir_name}" for dir_name in children]).select(
        *schema.names
    )
