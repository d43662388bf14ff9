"""Industry peer benchmarks that are robust to data entry errors: quantiles and sigma-clipped means."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    percentile_approx,
    struct,
)

from trefoil.functions.numbers import to_hundredths, rounded_mean_from_sum
from trefoil.rules import MEASURES
from trefoil.schemas import SCORE_COLUMN

PERCENTILES = (10, 25, 50, 75, 90)

_CLIPPED_STATS_SCHEMA = "industry string, scored_count long, scored_sum double, kept_count long, kept_sum double, rounds int"


def score_quantiles(ratings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate `PERCENTILES` of each normalized score per industry using mergeable sketches.

    Each result is an observed value whose rank is within `rank_error` times the group size of the exact rank.
    """
    fractions = [percent / 100 for percent in PERCENTILES]
    sketches = (
        struct(
            lit(measure).alias("pillar"),
            F.count(f"{measure}_score_normalized").alias("scored_count"),
            percentile_approx(
                f"{measure}_score_normalized", fractions, round(1 / rank_error)
            ).alias("values"),
        )
        for measure in MEASURES
    )
    quantiles = (
        get("values", index).alias(f"p{percent}")
        for index, percent in enumerate(PERCENTILES)
    )
    return (
        ratings.groupBy("industry")
        .agg(array(*sketches).alias("pillars"))
        .select("industry", inline("pillars"))
        .where(col("scored_count") > 0)
        .select("industry", "pillar", "scored_count", *quantiles)
    )


def clipped_industry_means(ratings: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute each industry's mean score before and after iterative sigma clipping.

    Each iteration drops scores more than `num_stddevs` standard deviations from the mean of the remaining scores,
    until no outliers are left. The ratings are scanned once: all iterations use a per-industry histogram of
    two-decimal scores.
    """

    def clip_industry(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("value")
        stats = _sigma_clip(
            [int(value) for value in histogram["value"]],
            histogram["count"].tolist(),
            num_stddevs,
        )
        return pd.DataFrame([(histogram["industry"].iloc[0], *stats)])

    counts = (
        ratings.dropna(subset=["industry", SCORE_COLUMN])
        .groupBy("industry", to_hundredths(SCORE_COLUMN).alias("value"))
        .count()
    )
    return (
        counts.groupBy("industry")
        .applyInPandas(clip_industry, _CLIPPED_STATS_SCHEMA)
        .select(
            "industry",
            "scored_count",
            "kept_count",
            rounded_mean_from_sum("scored_sum", "scored_count").alias("plain_mean"),
            rounded_mean_from_sum("kept_sum", "kept_count").alias("clipped_mean"),
            "rounds",
        )
    )


def _sigma_clip(
    values: list[int], counts: list[int], num_stddevs: int
) -> tuple[int, float, int, float, int]:
    """Return the count and sum before and after clipping, and the number of iterations that removed outliers.

    All terms are scaled by the count to keep the arithmetic in integers, so a score exactly on the threshold is kept.
    """
    prefix_sums = [
        [0, *accumulate(count * value**power for value, count in zip(values, counts))]
        for power in range(3)
    ]
    start, stop, iterations = 0, len(values), 0
    while True:
        count, total, sum_squares = (
            prefix_sum[stop] - prefix_sum[start] for prefix_sum in prefix_sums
        )
        threshold = isqrt(num_stddevs**2 * (count * sum_squares - total**2))
        new_start = bisect_left(
            values, total - threshold, start, stop, key=count.__mul__
        )
        new_stop = bisect_right(
            values, total + threshold, start, stop, key=count.__mul__
        )
        if (new_start, new_stop) == (start, stop):
            return (
                prefix_sums[0][-1],
                float(prefix_sums[1][-1]),
                count,
                float(total),
                iterations,
            )
        start, stop, iterations = new_start, new_stop, iterations + 1
