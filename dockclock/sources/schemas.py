"""Input table schemas. Only ``tenant`` is never null, and any table may contain duplicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")


def small_frame(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Reading it requires no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


SCHEMAS = {
    "tenants": schema_of(
        tenant=TEXT, server_name=TEXT, database_name=TEXT, active=FLAG
    ),
    "tenant_routines": schema_of(tenant=TEXT, routine_name=TEXT, routine_type=TEXT),
    "ola": schema_of(frequency=TEXT, target_days=INT),
    "datasets": schema_of(
        tenant=TEXT, dataset_id=LONG, dataset_name=TEXT, schedule=TEXT
    ),
    "dataset_details": schema_of(
        tenant=TEXT,
        detail_id=LONG,
        dataset_id=LONG,
        detail_name=TEXT,
        file_pattern=TEXT,
        file_ext=TEXT,
    ),
    "maps": schema_of(
        tenant=TEXT,
        map_id=LONG,
        detail_id=LONG,
        map_name=TEXT,
        map_folder=TEXT,
        server_name=TEXT,
        database_name=TEXT,
        table_name=TEXT,
        adv_tracking=FLAG,
        active=FLAG,
    ),
    "file_inventory": schema_of(
        tenant=TEXT,
        inventory_id=LONG,
        zone_name=TEXT,
        path=TEXT,
        folder=TEXT,
        file_name=TEXT,
        file_ext=TEXT,
        created_at=TIME,
        modified_at=TIME,
        file_size=LONG,
        file_master_id=LONG,
        recorded_at=TIME,
    ),
    "load_log": schema_of(
        tenant=TEXT,
        file_name=TEXT,
        source_file_name=TEXT,
        file_size=LONG,
        map_name=TEXT,
        records_written=LONG,
        load_start=TIME,
        load_end=TIME,
    ),
    "step_log": schema_of(
        tenant=TEXT,
        dataset_id=LONG,
        function_name=TEXT,
        in_folder=TEXT,
        in_name=TEXT,
        out_folder=TEXT,
        out_name=TEXT,
        in_created_at=TIME,
        in_size=LONG,
        started_at=TIME,
    ),
    "job_log": schema_of(
        tenant=TEXT,
        dataset_id=LONG,
        log_folder=TEXT,
        loaded_file=TEXT,
        function_name=TEXT,
        started_at=TIME,
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def check_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` listing any expected columns that are missing or mistyped."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
        for field in expected
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")
