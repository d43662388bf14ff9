"""Arithmetic on two-decimal scores that is deterministic regardless of partitioning.

Floating-point sums of values such as 0.1 are order-dependent, so a mean on a rounding tie could vary
between runs. Scores are therefore summed as whole hundredths. Doubles represent those exactly up to
2**53 (about a trillion rows) and, unlike integers, do not overflow on a mistyped score.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, regexp_replace, rint, try_divide, when

from trefoil.functions import ColumnOrName, as_column

DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark would otherwise rank NaN above every score."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain Spark cast would also accept `12d` and `0x1p3`."""
    return when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer value (`3`, `3.0`, `3e0`) as an exact decimal. Return null for any other input."""
    return when(parse_number(text) % 1 == 0, text.try_cast("decimal(20, 0)"))


def to_hundredths(score: ColumnOrName) -> Column:
    """Convert a two-decimal score to a whole number of hundredths."""
    return rint(as_column(score) * 100)


def from_hundredths(value: Column) -> Column:
    """Round hundredths half to even and convert to a score. Adding zero normalizes -0.0 to 0.0."""
    return rint(value) / 100 + 0.0


def score_difference(score: ColumnOrName, other: ColumnOrName) -> Column:
    """Return `score - other`, rounded to two decimals to remove floating-point error."""
    return from_hundredths((as_column(score) - as_column(other)) * 100)


def sum_hundredths(score: ColumnOrName) -> Column:
    """Aggregate scores into an exact sum, in hundredths."""
    return F.sum(to_hundredths(score))


def mean_from_sum(total_hundredths: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the unrounded mean score from a sum of hundredths. Return null if the count is zero."""
    return try_divide(total_hundredths, as_column(count) * 100)


def rounded_mean_from_sum(
    total_hundredths: ColumnOrName, count: ColumnOrName
) -> Column:
    """Compute the mean score from a sum of hundredths, rounded half away from zero to two decimals."""
    return F.round(try_divide(total_hundredths, count)) / 100


def rounded_mean_score(score: ColumnOrName) -> Column:
    """Aggregate non-null scores into a mean, rounded half away from zero to two decimals."""
    return rounded_mean_from_sum(sum_hundredths(score), F.count(score))


def percent_of(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `count` as a percentage of `total`, rounded half up to one decimal."""
    return F.round(try_divide(as_column(count) * 1000, total)) / 10


def format_score(score: Column) -> Column:
    """Format a score for KPI display, such as `63.1/100`. Nulls are preserved."""
    return when(score.isNotNull(), format_string("%.1f/100", F.round(score, 1)))


def score_text(score: Column) -> Column:
    """Format a score as the shortest string with at least one decimal (`75.0`, `47.34`) and no exponent."""
    fixed_point = regexp_replace(format_string("%.2f", score), "0$", "")
    return when(F.abs(score) >= 1e7, fixed_point).otherwise(score.cast("string"))
