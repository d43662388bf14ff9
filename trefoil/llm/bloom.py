"""A blocked Bloom filter of 64-bit hashes, built on Spark and capped in size so it can always be broadcast."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod

# Maximum number of 64-bit slots (16 MB). Overfilling raises the false positive rate but never causes false negatives.
MAX_SLOTS = 1 << 21
# Offsets of the six-bit hash fields. Each field selects one bit to set in the hash's slot.
_HASH_BIT_OFFSETS = (34, 40, 46, 52)


def build_bloom_filter(df: DataFrame, hash_col: Column) -> Broadcast[np.ndarray]:
    """Build a Bloom filter from `hash_col` of a materialized DataFrame and broadcast its slots."""
    hashes_df = df.select(hash_col.alias("hash"))
    slots = np.zeros(min(1 << hashes_df.count().bit_length(), MAX_SLOTS), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))"
        for offset in _HASH_BIT_OFFSETS
    )
    slot_masks = (
        hashes_df.groupBy(pmod("hash", lit(len(slots))))
        .agg(bit_or(expr(mask_expr)))
        .toArrow()
    )
    slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return df.sparkSession.sparkContext.broadcast(slots)


def might_contain(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership: False if definitely absent, True if possibly present."""
    slot, found = slots[hashes & (len(slots) - 1)], 1
    for offset in _HASH_BIT_OFFSETS:
        found = found & (slot >> ((hashes >> offset) & 63))
    return found.astype(bool)
