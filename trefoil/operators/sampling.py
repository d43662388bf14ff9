"""Deterministic fixed-size sampling that avoids sorting or shuffling the full source table."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from trefoil.sources.scratch import materialize

BUCKETS = 2**15


def stratified_sample(
    df: DataFrame, stratum_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` rows per non-null value of a string column, uniformly and without replacement.

    `weight` is the stratum's row count divided by its sample size. Rows are logically ordered by a content
    hash, so the sample does not depend on partitioning, and duplicate rows are sampled individually. The
    first pass counts the rows per hash bucket, which is enough to sample positions in that order. The
    second pass fetches only the buckets that contain those positions.
    """

    def sample_positions(buckets: pd.DataFrame) -> pd.DataFrame:
        buckets = buckets.sort_values("bucket")
        end_offsets = buckets["count"].cumsum().to_numpy()
        rng = np.random.default_rng(
            [seed, zlib.crc32(buckets[stratum_col].iloc[0].encode())]
        )
        offsets = rng.choice(end_offsets[-1], min(size, end_offsets[-1]), replace=False)
        bucket_indices = np.searchsorted(end_offsets, offsets, side="right")
        sampled_buckets = buckets.iloc[bucket_indices][[stratum_col, "bucket"]]
        return sampled_buckets.assign(
            place=end_offsets[bucket_indices] - offsets,
            weight=end_offsets[-1] / len(offsets),
        )

    bucket_keys = [stratum_col, "bucket"]
    hashed = df.dropna(subset=[stratum_col]).withColumn(
        "bucket", pmod(xxhash64(*df.columns), lit(BUCKETS))
    )
    bucket_counts = hashed.groupBy(*bucket_keys).count()
    positions_schema = f"{stratum_col} string, bucket long, place long, weight double"
    positions = materialize(
        bucket_counts.groupBy(stratum_col).applyInPandas(
            sample_positions, positions_schema
        )
    )

    running_count = F.sum("count").over(
        Window.partitionBy(*bucket_keys).orderBy(*df.columns)
    )
    return (
        hashed.join(positions, bucket_keys, "left_semi")
        .groupBy(*hashed.columns)
        .count()
        .withColumn("last_place", running_count)
        .join(positions, bucket_keys)
        .where("place > last_place - count AND place <= last_place")
        .select(*df.columns, "weight")
    )
