"""Strict date parsing and date truncation, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    trunc,
    try_to_date,
    unix_seconds,
    when,
)

from trefoil.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"


def parse_processing_date(text: ColumnOrName) -> Column:
    """Parse a day-month-year date with optional leading zeros. Return null if invalid."""
    return when(
        as_column(text).rlike(rf"\A\d\d?-\d\d?-{_YEAR_PATTERN}\z"),
        try_to_date(text, "d-M-yyyy"),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date. Return null if invalid."""
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp without an offset as UTC. Return null for any other input."""
    is_well_formed = text.rlike(rf"\A{_ISO_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?\z")
    return when(is_well_formed, concat(text, lit("Z")).try_cast("timestamp"))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")
