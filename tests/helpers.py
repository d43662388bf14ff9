"""Helpers for building small test tables and comparing results."""

import tracemalloc
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from trefoil import schemas
from trefoil.sources.tables import TABLE_SCHEMAS


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(records, schema):
    """Build an Arrow table from dictionaries using the given Spark schema. Missing keys become null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_dataframe(spark, records, schema):
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def ratings(spark, *records):
    return make_dataframe(spark, records, schemas.RAW_RATINGS)


def update(update_id, ticker, published, total_score, **overrides):
    published_at = published and parse_utc(published)
    received_at = published_at or parse_utc("2026-06-01")
    timestamps = {"published_at": published_at, "received_at": received_at}
    return {
        "update_id": update_id,
        "ticker": ticker,
        "total_score": total_score,
        **timestamps,
        **overrides,
    }


def denormalize_total(score):
    """Convert a normalized score back to the raw total score."""
    return 600 + score * 9.36


def write_tables(folder, **tables):
    """Write the input tables to `folder` as Parquet from lists of dictionaries. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(rows):
    return rows.toArrow().to_pylist()


def collect_row_counts(rows, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return _to_multiset((rows.select(*columns) if columns else rows).toArrow())


def failing(rows):
    """Append a partition to the DataFrame whose task fails at execution time."""
    failing_df = rows.sparkSession.range(0, 1, numPartitions=1).where(
        "assert_true(id < 0, 'made to fail') IS NULL"
    )
    return rows.union(
        failing_df.selectExpr(*(f"CAST(NULL AS {dtype})" for _, dtype in rows.dtypes))
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have identical column names and rows, ignoring row order."""
    actual, expected = (
        side if isinstance(side, pa.Table) else side.toArrow()
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}\nmissing: {list(expected_rows - actual_rows)[:3]}"


def _to_multiset(table):
    return Counter(_to_hashable(row) for row in table.to_pylist())


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value


def measure_peak_memory_mb(func):
    """Call `func` and return its result and its peak Python and NumPy memory usage in MB."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
