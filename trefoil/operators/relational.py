"""General-purpose relational operators that tolerate key skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    max_by,
    shiftright,
    struct,
    substring,
)

from trefoil.functions import ColumnOrName
from trefoil.sources.scratch import materialize, with_size_stats

MAX_IN_FILTER_KEYS = 1000
# Each 4 kB bitmap covers 32,768 ids, so this limit is 32 MB and covers over 250 million rows.
MAX_BROADCAST_BITMAPS = 8192


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and nulls."""
    return reduce(DataFrame.unionByName, dfs)


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep the rows where `column` equals `value`. Nulls never match."""
    return df.filter(col(column) == lit(value))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a lookup table that has one row per join key.

    This replaces a window over the key, which would send a hot key's rows to one task. If its measured
    size is small, the lookup is broadcast and `df` is not shuffled; otherwise a shuffle join is used.
    """
    lookup = with_size_stats(lookup)
    if not match_nulls:
        return df.join(lookup, list(on), how)
    key_aliases = {key: f"lookup_{key}" for key in on}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` is in `keys_df`. Small key sets use an IN filter so the scan can skip files and pages."""
    key_values = [
        value
        for (value,) in keys_df.select(key).distinct().take(MAX_IN_FILTER_KEYS + 1)
    ]
    return (
        df.filter(col(key).isin(key_values))
        if len(key_values) <= MAX_IN_FILTER_KEYS
        else df.join(keys_df, key, "semi")
    )


def filter_by_sequential_ids(
    df: DataFrame, ids_df: DataFrame, key: str, keep_matches: bool = True
) -> DataFrame:
    """Keep the rows whose `key` is in `ids_df`, or those whose key is not if `keep_matches` is false.

    Intended for non-null keys in consecutive ranges, such as those from `monotonically_increasing_id`. At one bit
    per id, the bitmaps can be broadcast even when a table of ids would be far too large, so `df` is not shuffled.
    """
    bucket = bitmap_bucket_number(key).alias("id_bucket")
    bit_position = bitmap_bit_position(key)
    bitmaps = materialize(
        ids_df.groupBy(bucket).agg(
            bitmap_construct_agg(bit_position).alias("id_bitmap")
        )
    )
    if bitmaps.count() <= MAX_BROADCAST_BITMAPS:
        bitmaps = broadcast(bitmaps)
    byte = conv(
        F.hex(substring("id_bitmap", shiftright(bit_position, 3).cast("int") + 1, 1)),
        16,
        10,
    ).cast("int")
    is_match = getbit(byte, (bit_position % 8).cast("int")).eqNullSafe(1)
    return (
        df.select("*", bucket)
        .join(bitmaps, "id_bucket", "left")
        .filter(is_match == keep_matches)
        .select(*df.columns)
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    row_number_col: str = "position",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `row_number_col`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), each task keeps only its local
    top `k` per group before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn(row_number_col, row_number).filter(
        col(row_number_col) <= k
    )
    return top_rows.withColumn(row_number_col, col(row_number_col).cast("long"))


def first_row(order_by: Sequence[Column], columns: Sequence[str]) -> Column:
    """Build an aggregate returning a struct of `columns` from the first row by `order_by`, ascending with nulls last."""
    sort_keys = (expr for key in order_by for expr in (key.isNull(), key))
    return F.min(struct(*sort_keys, struct(*columns).alias("row")))["row"]


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    last_row = max_by(struct(*value_cols), struct(*order_by)).alias("last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "last.*")
