"""Transform the provider's raw ratings into the 34-column enriched schema. No step drops or merges rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trefoil.functions import scores
from trefoil.functions.dates import parse_processing_date
from trefoil.functions.numbers import finite
from trefoil.functions.text import clean_exchange, clean_ticker, strip_text
from trefoil.operators.ranking import PEER_RANKING_COLUMNS, with_ranking_columns
from trefoil.rules import DEFAULT_RULES, MEASURES, PILLARS, ScoringRules
from trefoil.schemas import (
    ENRICHED_RATINGS,
    LINK_COLUMNS,
    RISK_COLUMN,
    SCORE_COLUMN,
    SCORE_COLUMNS,
)


@dataclass(frozen=True)
class Run:
    """Timestamp and date of a pipeline run, captured once for consistency across rows and reruns."""

    ingested_at: datetime
    as_of_date: date

    @classmethod
    def at(cls, timestamp: datetime | None = None) -> Run:
        """Create a run context for `timestamp`, which defaults to now. Naive datetimes are treated as UTC."""
        timestamp = timestamp or datetime.now(timezone.utc)
        timestamp = (
            timestamp.astimezone(timezone.utc)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=timezone.utc)
        )
        return cls(timestamp, timestamp.date())


def normalize_headers(raw: DataFrame) -> DataFrame:
    """Strip and lower-case the column names."""
    return raw.toDF(*(name.strip().lower() for name in raw.columns))


def drop_unused(raw: DataFrame) -> DataFrame:
    """Drop the logo, website and CIK columns, if present."""
    return raw.drop(*LINK_COLUMNS)


def with_finite_scores(raw: DataFrame) -> DataFrame:
    """Replace NaN and infinite raw scores with null."""
    return raw.withColumns({name: finite(name) for name in SCORE_COLUMNS})


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Clean the identifier columns, raw scores and processing date. Grades and levels are left unchanged."""
    return with_finite_scores(raw).withColumns(
        {
            "ticker": clean_ticker("ticker"),
            "name": strip_text("name"),
            "industry": strip_text("industry"),
            "exchange": clean_exchange("exchange"),
            "last_processing_date": parse_processing_date("last_processing_date"),
        }
    )


def score_ratings(raw: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Clean raw ratings and add the four normalized scores and the risk band to each row."""
    normalized = {
        f"{measure}_score_normalized": scores.scale_score(
            f"{measure}_score", *rules.bounds[measure]
        )
        for measure in MEASURES
    }
    band = scores.risk_band(SCORE_COLUMN, rules.risk_floors, rules.missing_label)
    return clean_ratings(raw).withColumns(normalized).withColumn(RISK_COLUMN, band)


def with_grade_numbers(
    ratings: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add an ordinal encoding of each of the four letter grades."""
    return ratings.withColumns(
        {
            f"{measure}_grade_numeric": scores.grade_ordinal(
                f"{measure}_grade", rules.grades
            )
            for measure in MEASURES
        }
    )


def with_pillar_extremes(scored: DataFrame) -> DataFrame:
    """Add each rating's strongest and weakest pillar."""
    pillars = [col(f"{pillar}_score_normalized") for pillar in PILLARS]
    return scored.withColumns(
        {
            "strongest_pillar": scores.strongest_pillar(*pillars),
            "weakest_pillar": scores.weakest_pillar(*pillars),
        }
    )


def with_above_average(rows: DataFrame) -> DataFrame:
    """Flag the ratings whose score exceeds their `industry_avg_score`."""
    return rows.withColumn(
        "above_industry_avg",
        scores.above_peer_average(SCORE_COLUMN, "industry_avg_score"),
    )


def stamp_run(rows: DataFrame, run: Run) -> DataFrame:
    """Add the run's `ingested_at` and `as_of_date` audit columns."""
    return rows.withColumns(
        {"ingested_at": lit(run.ingested_at), "as_of_date": lit(run.as_of_date)}
    )


def with_row_level_columns(
    raw: DataFrame, run: Run, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add the enriched columns that depend only on the row itself: all except the peer comparisons."""
    return (
        raw.transform(normalize_headers)
        .transform(drop_unused)
        .transform(score_ratings, rules)
        .transform(with_grade_numbers, rules)
        .transform(with_pillar_extremes)
        .transform(stamp_run, run)
    )


def enrich_ratings(
    raw: DataFrame, run: Run, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Enrich raw ratings and select the columns of the `ENRICHED_RATINGS` schema."""
    ranked = with_ranking_columns(
        with_row_level_columns(raw, run, rules), *PEER_RANKING_COLUMNS
    )
    return with_above_average(ranked).select(*ENRICHED_RATINGS.names)
