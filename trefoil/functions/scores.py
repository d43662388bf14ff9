"""Derived rating columns: 0-100 scores, grade ordinals, risk band, and strongest and weakest pillar."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    create_map,
    elt,
    greatest,
    least,
    lit,
    try_element_at,
    upper,
    when,
)

from trefoil.functions import ColumnOrName, as_column
from trefoil.functions.numbers import from_hundredths
from trefoil.functions.text import strip_text
from trefoil.rules import (
    GRADE_SCALE,
    PILLARS,
    RISK_BANDS,
    RISK_THRESHOLDS,
    UNKNOWN_RISK,
)

PILLAR_LABELS = tuple(pillar.capitalize() for pillar in PILLARS)


def scale_score(raw_score: ColumnOrName, min_score: float, max_score: float) -> Column:
    """Min-max scale a score to 0..100 with two decimals, rounding half to even. Outliers are not clamped.

    Dividing last preserves exact ties, so they round correctly without decimal arithmetic.
    """
    return from_hundredths(
        (as_column(raw_score) * 10_000.0 - min_score * 10_000.0)
        / float(max_score - min_score)
    )


def normalize_grade(grade: ColumnOrName) -> Column:
    """Trim and uppercase a letter grade for lookup."""
    return upper(strip_text(grade))


def grade_ordinal(
    grade: ColumnOrName, scale: Mapping[str, int] = GRADE_SCALE
) -> Column:
    """Map a letter grade to its ordinal, or to 0 if it is null or unknown."""
    ordinals = create_map(*(lit(item) for entry in scale.items() for item in entry))
    # Try the raw value first: nearly all grades are already normalized, and a lookup is cheaper than normalizing.
    return coalesce(
        try_element_at(ordinals, grade),
        try_element_at(ordinals, normalize_grade(grade)),
        lit(0),
    )


def risk_band(
    score: ColumnOrName,
    thresholds: Sequence[float] = RISK_THRESHOLDS,
    missing_label: str = UNKNOWN_RISK,
) -> Column:
    """Return the risk band for a normalized total score."""
    score = as_column(score)
    band = when(score.isNull(), missing_label)
    for threshold, label in zip(thresholds, RISK_BANDS):
        band = band.when(score >= threshold, label)
    return band.otherwise(RISK_BANDS[-1])


def band_floor(
    score: ColumnOrName, thresholds: Sequence[float] = RISK_THRESHOLDS
) -> Column:
    """Return the inclusive lower bound of a score's risk band, or null for the worst band, which has none."""
    score = as_column(score)
    return coalesce(*(when(score >= threshold, threshold) for threshold in thresholds))


def strongest_pillar(environment: Column, social: Column, governance: Column) -> Column:
    """Return the name of the highest-scoring pillar, ignoring nulls. Ties resolve to the first pillar."""
    return _select_pillar_label(greatest, (environment, social, governance))


def weakest_pillar(environment: Column, social: Column, governance: Column) -> Column:
    """Return the name of the lowest-scoring pillar, ignoring nulls. Ties resolve to the first pillar."""
    return _select_pillar_label(least, (environment, social, governance))


def _select_pillar_label(
    selector: Callable[..., Column], scores: Sequence[Column]
) -> Column:
    position = array_position(array(*scores), selector(*scores))
    return elt(position.cast("int"), *map(lit, PILLAR_LABELS))


def above_peer_average(score: ColumnOrName, peer_average: ColumnOrName) -> Column:
    """Check whether a score is strictly above the rounded peer average. Return false if either is null."""
    return coalesce(as_column(score) > as_column(peer_average), lit(False))
