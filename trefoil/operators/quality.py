"""Data quality checks on the models, and validation of raw ratings before they are loaded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    unix_date,
    when,
)

from trefoil.functions.dates import parse_processing_date
from trefoil.functions.numbers import finite, sum_hundredths
from trefoil.functions.scores import normalize_grade
from trefoil.functions.text import clean_ticker, has_text, is_blank
from trefoil.operators.relational import join_lookup, first_row, union_all
from trefoil.rules import DEFAULT_RULES, ScoringRules
from trefoil.schemas import GRADE_COLUMNS, SCORE_COLUMN


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value of `column`, with its row count as `n_records`."""
    counts = (
        rows.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("n_records"))
    )
    return counts.filter(col("n_records") > 1)


def check_not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return rows.filter(col(column).isNull())


CHECK_FUNCTIONS = {"unique": check_unique, "not_null": check_not_null}


@dataclass(frozen=True)
class Check:
    """A data quality check on a model column. Each row returned by its function counts as one failure."""

    model: str
    column: str
    name: str

    def __post_init__(self) -> None:
        if self.name not in CHECK_FUNCTIONS:
            raise ValueError(
                f"unknown check {self.name!r}; choose from {sorted(CHECK_FUNCTIONS)}"
            )


def quality_report(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its number of `failures`. All checks run even if some fail."""
    if not checks:
        raise ValueError("declare at least one check")
    results = (
        CHECK_FUNCTIONS[check.name](models[check.model], check.column).agg(
            lit(check.model).alias("model"),
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            count("*").alias("failures"),
        )
        for check in checks
    )
    return union_all(*results).withColumn("passed", col("failures") == 0)


def control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, distinct ticker count and score sum per dataset and `as_of_date`."""
    labelled = (
        rows.select(lit(name).alias("dataset"), "as_of_date", "ticker", SCORE_COLUMN)
        for name, rows in datasets.items()
    )
    return (
        union_all(*labelled)
        .groupBy("dataset", "as_of_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ticker").alias("ticker_count"),
            (sum_hundredths(SCORE_COLUMN) / 100).alias("score_sum"),
        )
    )


def null_failures(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check several columns for nulls in one pass, returning each row once per null column, named in `column_name`."""
    null_columns = array(*(when(col(name).isNull(), name) for name in columns))
    return rows.select(explode(null_columns).alias("column_name"), "*").dropna(
        subset=["column_name"]
    )


def with_rejection_reasons(
    raw_ratings: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add `reasons`, a comma-separated list of validation failures that would distort the marts; empty for valid rows."""
    keyed = raw_ratings.withColumn("key", clean_ticker("ticker"))
    duplicate_keys = check_unique(keyed.filter(has_text("key")), "key")
    out_of_range = (
        ~finite(f"{measure}_score").between(*bounds)
        for measure, bounds in rules.bounds.items()
    )
    unknown_grade = (
        ~array_contains(lit(list(rules.grades)), normalize_grade(name))
        for name in GRADE_COLUMNS
    )
    rejection_rules = {
        "no_ticker": ~has_text("key"),
        "repeated_ticker": col("n_records").isNotNull(),
        "no_industry": is_blank("industry"),
        "no_total": finite("total_score").isNull(),
        "out_of_range": reduce(or_, out_of_range),
        "unknown_grade": reduce(or_, unknown_grade),
        "bad_date": parse_processing_date("last_processing_date").isNull(),
    }
    reasons = concat_ws(
        ",", *(when(condition, reason) for reason, condition in rejection_rules.items())
    )
    return join_lookup(keyed, duplicate_keys, ["key"]).select(
        *raw_ratings.columns, reasons.alias("reasons")
    )


def dedupe_ratings(cleaned: DataFrame) -> DataFrame:
    """Keep the most recently processed row per ticker, adding the ticker's original row count as `n_records`.

    Ties are broken by highest total, then by name and industry ascending. Rows without a ticker are dropped.
    """
    order_by = (
        -unix_date("last_processing_date"),
        -col("total_score"),
        col("name"),
        col("industry"),
    )
    latest_row = first_row(
        order_by, [name for name in cleaned.columns if name != "ticker"]
    )
    return (
        cleaned.filter(has_text("ticker"))
        .groupBy("ticker")
        .agg(latest_row.alias("chosen"), count("*").alias("n_records"))
        .select("ticker", "chosen.*", "n_records")
    )
