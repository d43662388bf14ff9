"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, isnull, struct
from pyspark.sql.types import LongType

from trefoil.functions import ColumnOrName
from trefoil.llm import rows
from trefoil.llm.gray_index import PAGE_SIZE, find_near_duplicate_edges
from trefoil.llm.words import WHITESPACE_TABLE, TokenizedTexts, block_ranges
from trefoil.operators.components import find_connected_components
from trefoil.operators.relational import join_lookup
from trefoil.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count each time. A text with
    fewer than `shingle_words` words is a single shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        blocks = (
            TokenizedTexts(texts[block], WHITESPACE_TABLE)
            for block in block_ranges(texts)
        )
        return pa.array(
            np.concatenate(
                [_compute_fingerprints(words, shingle_words) for words in blocks]
            )
        )

    return arrow_udf(fingerprint_batch, LongType())(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `kept` for each row of `documents` (`doc_id`, `text`).

    Documents are connected if the Hamming distance between their fingerprints is at most `max_distance`, with
    no false negatives. `component_id` is the smallest id in the connected component, and that document is
    marked `kept`. Fingerprints are deduplicated before indexing.

    Null and blank texts have fingerprint 0 and so form a group. Null ids sort last, so `component_id` is null
    only if every id in the group is null. Duplicate rows get identical results. Other columns are ignored,
    and empty input produces empty output.
    """
    return _assign_groups(documents, shingle_words, max_distance, page_size).select(
        "key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        expr("key = keeper AS kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per group from `find_near_duplicate_groups`, even if that row has exact duplicates."""
    groups = materialize(
        _assign_groups(documents, shingle_words, max_distance, PAGE_SIZE)
    )
    representatives = rows.exclude_by_key(documents, groups.filter("key != keeper"))
    return (
        rows.deduplicate_documents(representatives, "text")
        if rows.has_duplicate_keys(groups.filter("key = keeper"))
        else representatives
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with the key of its group's representative as `keeper`."""
    fingerprints = documents.select(
        rows.row_key("text"), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    components = find_connected_components(
        find_near_duplicate_edges(
            materialize(fingerprints.select("fingerprint").distinct()),
            max_distance,
            page_size,
        )
    )
    members = join_lookup(fingerprints, components, ["fingerprint"]).withColumn(
        "root", coalesce("parent", "fingerprint")
    )
    representative_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    return join_lookup(
        members,
        members.groupBy("root").agg(representative_key.alias("keeper")),
        ["root"],
    )


def _compute_fingerprints(words: TokenizedTexts, shingle_words: int) -> np.ndarray:
    remaining = words.remaining()
    starts = np.flatnonzero(
        (remaining >= shingle_words) | (remaining == words.counts[words.owners])
    )
    joined, offsets = words.joined()
    spans = map(
        slice,
        offsets[starts].tolist(),
        (offsets[starts + np.minimum(remaining[starts], shingle_words)] - 1).tolist(),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)),
        "<u8",
        len(starts),
    )

    # A 256-bin histogram of each hash byte per text is far cheaper than counting 64 bits per shingle.
    n_texts = len(words.counts)
    text_indices = words.owners[starts]
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * n_texts).reshape(
            n_texts, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=n_texts)[:, None]
    )
    return np.packbits(majority_bits, axis=1).view("<i8").ravel()
