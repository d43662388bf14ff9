"""Candidate filters for an exact set containment join (Xiao et al., "Efficient Similarity Joins", 2008).

A probe is contained in a block if the block has at least a given fraction of the probe's distinct tokens. Both
inputs are postings: one row per set and `token`, with the set's `size` and the token's zero-based `position`
in it. Positions follow a global token ordering, rarest token first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, lit

from trefoil.sources.scratch import materialize


def min_required_overlap(size: Column, threshold: float) -> Column:
    """Return the minimum number of shared tokens a probe of this size needs to reach the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return greatest(ceil(size * threshold - 1e-9), lit(1))


def prefix_postings(probes: DataFrame, threshold: float) -> DataFrame:
    """Return the prefix postings of each `probe`: its rarest tokens, of which a containing block must have one."""
    with_min_overlap = probes.withColumn(
        "needed", min_required_overlap(col("size"), threshold)
    )
    return materialize(with_min_overlap.filter("position <= size - needed"))


def candidate_pairs(blocks: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the pairs (`block`, `probe`, `needed`) that pass the prefix, length and positional filters.

    The result includes every pair that reaches the threshold. All shared tokens up to a pair's last shared
    prefix token are counted, and the shorter remaining suffix is an upper bound on any further overlap.
    """
    left = blocks.selectExpr(
        "block", "token", "size", "size - position - 1 AS block_rest"
    )
    right = prefixes.selectExpr(
        "probe", "token", "needed", "size - position - 1 AS probe_rest"
    )
    shared_tokens = left.join(right, "token").filter("size >= needed")
    max_overlap = count("*") + F.min(least("block_rest", "probe_rest"))
    return (
        shared_tokens.groupBy("block", "probe", "needed")
        .agg(max_overlap.alias("reach"))
        .filter("reach >= needed")
        .drop("reach")
    )
