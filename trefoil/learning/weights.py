"""Estimate the weight of each pillar in the provider's total score, per industry."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from trefoil.rules import DEFAULT_RULES, PILLARS, ScoringRules

# A pillar is collinear if the preceding pillars leave at most this fraction of its sum of squares unexplained.
COLLINEARITY_TOLERANCE = 1e-11


def pillar_weights(
    cleaned_df: DataFrame, min_rows: int = 30, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return the least-squares weights (no intercept) and `rmse` per industry; all null if the fit is not unique.

    Only rows with all four raw scores in range are used. One aggregation computes each industry's Gram
    matrix, and Gaussian elimination on those columns solves its three normal equations. Column
    `m<i><j>` is the sum of term i times term j; terms 0 to 2 are the pillars and term 3 is the target.
    After elimination, `m33` holds the residual sum of squares.
    """
    in_range = " AND ".join(
        f"{name}_score BETWEEN {low} AND {high}"
        for name, (low, high) in rules.bounds.items()
    )
    # Fit the total minus the unweighted pillar sum: values stay small, and the fit is exact when all weights are 1.
    score_cols = [f"{pillar}_score" for pillar in PILLARS]
    terms = [*score_cols, f"(total_score - {' - '.join(score_cols)})"]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    product_sums = (
        expr(f"sum({terms[i]} * {terms[j]})").alias(f"m{i}{j}") for i, j in index_pairs
    )
    gram_df = (
        cleaned_df.filter(f"industry IS NOT NULL AND {in_range}")
        .groupBy("industry")
        .agg(count("*").alias("row_count"), *product_sums)
        .filter(col("row_count") >= min_rows)
        .withColumns({f"scale{i}": col(f"m{i}{i}") for i in range(len(PILLARS))})
    )

    for step in range(len(PILLARS)):
        pivot = f"m{step}{step}"
        gram_df = gram_df.withColumn(
            pivot,
            expr(
                f"if({pivot} > {COLLINEARITY_TOLERANCE} * scale{step}, {pivot}, null)"
            ),
        )
        gram_df = gram_df.withColumns(
            {
                f"m{i}{j}": expr(f"m{i}{j} - m{step}{i} * m{step}{j} / {pivot}")
                for i, j in index_pairs
                if i > step
            }
        )

    return (
        gram_df.withColumn("governance", expr("m23 / m22"))
        .withColumn("social", expr("(m13 - m12 * governance) / m11"))
        .withColumn(
            "environment", expr("(m03 - m01 * social - m02 * governance) / m00")
        )
        .selectExpr(
            "industry",
            "row_count",
            *(f"1 + {pillar} AS {pillar}_weight" for pillar in PILLARS),
            "round(sqrt(abs(m33) / row_count), 2) AS rmse",
        )
    )
