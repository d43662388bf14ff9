"""Column expressions for text, numbers, dates and scores. All of them run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. Columns pass through unchanged."""
    return col(value) if isinstance(value, str) else value
