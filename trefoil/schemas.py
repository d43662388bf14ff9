"""Explicit schemas for the input tables and the datasets passed between jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from trefoil.rules import MEASURES, PILLARS


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


IDENTITY_COLUMNS = ("ticker", "name", "industry", "exchange", "currency")
SCORE_COLUMNS = tuple(f"{measure}_score" for measure in MEASURES)
NORMALIZED_COLUMNS = tuple(f"{measure}_score_normalized" for measure in MEASURES)
GRADE_COLUMNS = tuple(f"{measure}_grade" for measure in MEASURES)
LEVEL_COLUMNS = tuple(f"{measure}_level" for measure in MEASURES)
LINK_COLUMNS = ("logo", "weburl", "cik")

# The two enriched columns that nearly every report uses.
SCORE_COLUMN = "total_score_normalized"
RISK_COLUMN = "esg_risk_label"

RATING = StructType(
    _make_fields(StringType(), *IDENTITY_COLUMNS)
    + _make_fields(DoubleType(), *SCORE_COLUMNS)
    + _make_fields(StringType(), *GRADE_COLUMNS, *LEVEL_COLUMNS, "last_processing_date")
)

RAW_RATINGS = StructType(RATING.fields + _make_fields(StringType(), *LINK_COLUMNS))

RATING_UPDATES = StructType(
    _make_fields(LongType(), "update_id")
    + _make_fields(TimestampType(), "published_at", "received_at")
    + RATING.fields
)

_RUN_FIELDS = [
    StructField("last_processing_date", DateType()),
    StructField("ingested_at", TimestampType()),
    StructField("as_of_date", DateType()),
]

# An extract without derived scores: the rating fields with typed dates, plus ingestion metadata.
PLAIN_EXTRACT = StructType(RATING.fields[:-1] + _RUN_FIELDS)

ENRICHED_RATINGS = StructType(
    _make_fields(StringType(), *IDENTITY_COLUMNS)
    + _make_fields(DoubleType(), *SCORE_COLUMNS, *NORMALIZED_COLUMNS)
    + _make_fields(
        StringType(),
        *GRADE_COLUMNS,
        *LEVEL_COLUMNS,
        RISK_COLUMN,
        "strongest_pillar",
        "weakest_pillar",
    )
    + _make_fields(LongType(), "industry_rank")
    + _make_fields(DoubleType(), "industry_avg_score")
    + _make_fields(BooleanType(), "above_industry_avg")
    + _make_fields(
        IntegerType(), *(f"{measure}_grade_numeric" for measure in ("total", *PILLARS))
    )
    + _RUN_FIELDS
)

ARCHIVED_LINES = StructType(
    _make_fields(LongType(), "line_id")
    + _make_fields(StringType(), "file_name", "line")
)

FILTER_SELECTIONS = StructType(
    _make_fields(LongType(), "selection_id")
    + _make_fields(StringType(), "industry", "risk", "grade")
)

DOCUMENTS = StructType(
    _make_fields(LongType(), "doc_id") + _make_fields(StringType(), "text")
)

EMBEDDING = ArrayType(FloatType())
CHUNK_METADATA = StructType(
    _make_fields(StringType(), "ticker", "name", "industry", "grade", "risk")
)

STORED_CHUNKS = StructType(
    _make_fields(LongType(), "chunk_id")
    + _make_fields(StringType(), "text")
    + _make_fields(CHUNK_METADATA, "metadata")
    + _make_fields(EMBEDDING, "embedding")
)

STANDING_QUESTIONS = StructType(
    _make_fields(LongType(), "question_id")
    + _make_fields(StringType(), "question", "industry")
    + _make_fields(EMBEDDING, "embedding")
)

CHAT_QUESTIONS = StructType(
    _make_fields(LongType(), "question_id")
    + _make_fields(TimestampType(), "asked_at")
    + _make_fields(StringType(), "question", "theme")
    + _make_fields(EMBEDDING, "embedding")
)
