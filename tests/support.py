"""Test helpers for building small tables and comparing results."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from dockclock import Period
from dockclock.sources.schemas import SCHEMAS, small_frame

JANUARY = Period.month_of(date(2024, 1, 1))
AS_OF = date(2024, 2, 15)
TENANT = "Acme"


def at(text):
    """Parse a string like ``01-02 10:59`` as a datetime in 2024."""
    return None if text is None else datetime.fromisoformat(f"2024-{text}")


def create_dataframe(spark, schema_ddl, rows):
    return small_frame(spark, DataType.fromDDL(schema_ddl), rows)


def create_input_table(spark, table_name, records):
    """Create an input DataFrame from dictionaries.

    The tenant defaults to ``TENANT``; other omitted columns are null.
    """
    tenant_records = [{"tenant": TENANT} | record for record in records]
    rows = [
        [record.get(column) for column in SCHEMAS[table_name].names]
        for record in tenant_records
    ]
    return small_frame(spark, SCHEMAS[table_name], rows)


def write_input_table(path, table_name, records):
    """Write an input table to a Parquet file, with the same defaults as ``create_input_table``."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    tenant_records = [{"tenant": TENANT} | record for record in records]
    pq.write_table(
        pa.Table.from_pylist(tenant_records, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_input_tables(folder, tables):
    """Write all input tables to a folder and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_input_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def row_counts(result, *columns):
    """Return a Counter of the rows in a Spark or Arrow result, for order-independent comparison."""
    if columns:
        result = result.select(*columns)
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    values = (
        [_round_if_float(value) for value in column.to_pylist()]
        for column in arrow_table.columns
    )
    return Counter(zip(*values, strict=True))


def _round_if_float(value):
    return float(f"{value:.11g}") if isinstance(value, float) else value


def evaluate_expression(spark, schema_ddl, rows, expression):
    """Evaluate a column expression on each row and return the values in input order."""
    return (
        create_dataframe(spark, schema_ddl, rows)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def run_duckdb_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def assert_arrow_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    extra_rows = row_counts(actual) - row_counts(expected)
    missing_rows = row_counts(expected) - row_counts(actual)
    assert (list(extra_rows)[:3], list(missing_rows)[:3]) == ([], [])


def list_data_files(folder):
    """Return the data files under a folder.

    Spark never reuses file names, so a rewrite changes the result.
    """
    return set(Path(folder).rglob("part-*"))


def count_rows_per_file(folder):
    """Return the row count of each Parquet file under a folder. Each file is one task's output."""
    return [
        pq.read_metadata(file).num_rows
        for file in list_data_files(folder.removeprefix("file:"))
    ]
