"""Join per-document decisions back to their source rows, even when ids are null or duplicated."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnull, lit, struct, to_json, xxhash64
from pyspark.sql.types import BooleanType

from trefoil.llm.bloom import build_bloom_filter, might_contain
from trefoil.operators.relational import top_k_per_group
from trefoil.sources.scratch import fits_broadcast, materialize


def row_key(*content_columns: str) -> Column:
    """Build a null-safe join key from `doc_id` and a hash of `content_columns`."""
    digest = xxhash64(
        *(part for name in content_columns for part in (isnull(name), col(name)))
    )
    return struct(
        col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    ).alias("key")


def to_keyed_rows(documents: DataFrame, *content_columns: str) -> DataFrame:
    """Return the join `key` and the original columns, nested in a `row` struct to avoid name collisions."""
    return documents.select(row_key(*content_columns), struct("*").alias("row"))


def join_decisions(keyed_rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left join `to_keyed_rows` output with `decisions` (at most one per `key`), avoiding a shuffle of unmatched rows.

    If `decisions` is too large to broadcast, a Bloom filter on its keys selects the candidate rows to join.
    """
    decisions = materialize(decisions)
    if fits_broadcast(decisions):
        return keyed_rows.join(decisions, "key", "left")
    bloom_filter = build_bloom_filter(decisions, xxhash64("key"))

    @arrow_udf(BooleanType())
    def might_have_decision(hashes: pa.Array) -> pa.Array:
        return pa.array(might_contain(bloom_filter.value, hashes.to_numpy()))

    is_candidate = might_have_decision(xxhash64("key"))
    joined = keyed_rows.filter(is_candidate).join(decisions, "key", "left")
    return joined.unionByName(
        keyed_rows.filter(~is_candidate), allowMissingColumns=True
    )


def exclude_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key("text")` is not in `keys` (an anti join)."""
    excluded_keys = keys.select("key", lit(True).alias("dropped")).distinct()
    return (
        join_decisions(to_keyed_rows(documents, "text"), excluded_keys)
        .filter("dropped IS NULL")
        .select("row.*")
    )


def deduplicate_documents(documents: DataFrame, *content_columns: str) -> DataFrame:
    """Deduplicate on `doc_id` and `content_columns`, deterministically keeping one row per key."""
    other_columns = [name for name in documents.columns if name not in content_columns]
    tiebreaker = to_json(struct(*(col("row")[name] for name in other_columns)))
    return top_k_per_group(
        to_keyed_rows(documents, *content_columns), ["key"], [tiebreaker], 1
    ).select("row.*")


def has_duplicate_keys(df: DataFrame) -> bool:
    """Return whether any `key` occurs more than once."""
    return not df.groupBy("key").count().filter("count > 1").isEmpty()
