"""Helpers for building test tables and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pitchledger.sources.schemas import SCHEMAS


def create_arrow_table(table_name, rows):
    """Build an Arrow table from tuples of all columns or dicts that may omit columns."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write all known tables to the folder as Parquet, empty where no rows are given."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_stored_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def _normalize_value(value):
    if isinstance(value, datetime):
        return round(value.timestamp() * 1e6)
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def assert_rows(actual, expected, ordered=False):
    """Assert that a DataFrame or list equals the expected rows, within floating-point tolerance."""
    rows = actual if isinstance(actual, list) else actual.collect()
    actual_rows = [_normalize_value(row) for row in rows]
    expected_rows = [_normalize_value(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def sql_connection(folder):
    """Return a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


@contextmanager
def settings(spark, values):
    """Set Spark session config values for the block and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def physical_plan(df):
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()
