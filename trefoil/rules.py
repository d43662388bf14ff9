"""The rating methodology: score bounds, the grade scale and the risk bands."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

PILLARS = ("environment", "social", "governance")
MEASURES = (*PILLARS, "total")

# Min-max normalization bounds: the raw scores that map to 0 and 100.
SCORE_BOUNDS = {
    "environment": (200, 719),
    "social": (160, 667),
    "governance": (75, 475),
    "total": (600, 1536),
}

# The provider's letter grades mapped to numeric values, from best to worst.
GRADE_SCALE = {"AAA": 7, "AA": 6, "A": 5, "BBB": 4, "BB": 3, "B": 2, "CCC": 1}

# Risk bands from best to worst, and the minimum normalized total score for each band except the last.
RISK_BANDS = ("Low Risk", "Medium Risk", "High Risk", "Very High Risk")
RISK_THRESHOLDS = (75.0, 50.0, 25.0)
LOW_RISK = RISK_BANDS[0]
UNKNOWN_RISK = "Unknown"


@dataclass(frozen=True)
class ScoringRules:
    """Scoring parameters that can be overridden when the provider changes its scale."""

    bounds: Mapping[str, tuple[float, float]] = field(default_factory=SCORE_BOUNDS.copy)
    grades: Mapping[str, int] = field(default_factory=GRADE_SCALE.copy)
    risk_floors: tuple[float, float, float] = RISK_THRESHOLDS
    missing_label: str = UNKNOWN_RISK

    def __post_init__(self) -> None:
        if set(self.bounds) != set(MEASURES):
            raise ValueError(f"bounds must name exactly {MEASURES}")
        if any(low >= high for low, high in self.bounds.values()):
            raise ValueError("each lower bound must lie below its upper bound")
        thresholds = list(self.risk_floors)
        if len(thresholds) != len(RISK_THRESHOLDS) or thresholds != sorted(
            set(thresholds), reverse=True
        ):
            raise ValueError("risk_floors must be three falling values")


DEFAULT_RULES = ScoringRules()
