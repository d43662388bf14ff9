"""Hamming-distance self-join of 64-bit fingerprints using a hierarchical Gray-order index.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Neighbours in Gray order share most leading bits, so a range of them is summarized by two
bitmasks: the bits that are always 1 and the bits that are always 0. Nested ranges form a tree. Wherever one
node's ones mask overlaps another's zeros mask, every fingerprint under the first differs from every one under
the second. The node pair is pruned once the number of such bits exceeds the maximum distance.

A single tree would still pair each node with thousands of others. However, if the bits are split into
`max_distance + n` blocks, two near-duplicate fingerprints match in at least `n` of them. One tree is built for each
combination of `n` blocks, using them as the sort prefix, so any mismatch in a prefix bit also prunes the pair.

The upper levels are DataFrames traversed with joins. The levels within a page of fingerprints are traversed by
the task that receives a candidate page pair, so a dense cluster of fingerprints is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    call_function,
    col,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
)

from trefoil.operators.components import merge_roots
from trefoil.sources.scratch import materialize
from trefoil.vectors import rebatch

BITS = 64
PAGE_SIZE = 2048
# Each node above the page level has up to 2 ** FAN_OUT_BITS children.
FAN_OUT_BITS = 6
# Maximum number of node pairs a task expands at a time.
PAIRS_PER_STEP = 8192

_PAGES_SCHEMA = "tree int, task long, number long, leading long, ones long, zeros long, fingerprints binary"
_CHILD_PAIR_OFFSETS = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])[:, None, :]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (`fingerprint`, smaller `parent`) forming the same components as all pairs within `max_distance` bits.

    `fingerprints` must be materialized and have a long column `fingerprint` of distinct values. Each page pair
    emits a spanning forest instead of every matching pair.
    """
    if not 0 <= max_distance <= BITS // 2:
        raise ValueError(f"distance must be from 0 to {BITS // 2}")
    pages = materialize(
        _build_pages(
            fingerprints,
            _plan_trees(fingerprints.count(), max_distance, page_size),
            page_size,
        )
    )
    num_tasks, pages_per_task = pages.agg(
        F.max("task") + 1, F.max("number") + 1
    ).first()
    pages = pages.withColumn(
        "node", col("task") * (pages_per_task or 1) + col("number")
    )

    pairs = _find_candidate_page_pairs(
        pages, (num_tasks or 1) * (pages_per_task or 1), max_distance
    )
    left = pages.selectExpr("tree", "node AS left", "leading", "fingerprints AS first")
    right = pages.selectExpr("tree", "node AS right", "fingerprints AS second")
    joined_pages = pairs.join(left, ["tree", "left"]).join(right, ["tree", "right"])

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                link_pages(
                    *(np.frombuffer(page.as_py(), np.int64) for page in page_pair),
                    prefix_mask.as_py(),
                    max_distance,
                )
                for prefix_mask, *page_pair in zip(*batch.columns)
            ]
            yield pa.record_batch(
                list(np.hstack(edges)), names=["fingerprint", "parent"]
            )

    return joined_pages.select("leading", "first", "second").mapInArrow(
        find_edges, "fingerprint long, parent long"
    )


def gray_rank(code: Column) -> Column:
    """Return the index of a 64-bit code in the reflected Gray sequence, stored as the bits of a long."""
    shifts = array(*map(lit, (1, 2, 4, 8, 16, 32)))
    return aggregate(
        shifts,
        code,
        lambda rank, shift: rank.bitwiseXOR(
            call_function("shiftrightunsigned", rank, shift)
        ),
    )


def link_pages(
    left_page: np.ndarray, right_page: np.ndarray, prefix_mask: int, max_distance: int
) -> np.ndarray:
    """Return a spanning forest of near-duplicate pairs that match on `prefix_mask`, as two rows: fingerprints and parents."""
    padded_size = 1 << (max(len(left_page), len(right_page)) - 1).bit_length()
    pages = (
        [left_page]
        if np.array_equal(left_page, right_page)
        else [left_page, right_page]
    )
    leaves = np.concatenate(
        [np.pad(page, (0, padded_size - len(page)), "edge") for page in pages]
    )
    values, value_indices = np.unique(leaves, return_inverse=True)
    ones = _build_tree_levels(leaves, np.bitwise_and)
    zeros = _build_tree_levels(~leaves, np.bitwise_and)
    roots = np.arange(len(values))
    components = _build_tree_levels(value_indices, _common_value)

    stack = [(padded_size.bit_length() - 1, np.array([[0], [len(pages) - 1]]))]
    while stack:
        level, pairs = stack.pop()
        a, b = pairs
        diff_bits = (ones[level][a] & zeros[level][b]) | (
            zeros[level][a] & ones[level][b]
        )
        is_candidate = (
            (a <= b)
            & (diff_bits & prefix_mask == 0)
            & (np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance)
        )
        # Skip node pairs already contained in one component, which keeps dense clusters cheap.
        pairs = pairs[
            :,
            is_candidate
            & (_common_value(components[level][a], components[level][b]) < 0),
        ]
        if level:
            child_pairs = (2 * pairs[:, :, None] + _CHILD_PAIR_OFFSETS).reshape(2, -1)
            offsets = range(0, child_pairs.shape[1], PAIRS_PER_STEP)
            stack += [
                (level - 1, child_pairs[:, offset : offset + PAIRS_PER_STEP])
                for offset in offsets
            ]
        elif pairs.size:
            merge_roots(roots, value_indices[pairs])
            components = _build_tree_levels(roots[value_indices], _common_value)
    has_parent = roots != np.arange(len(values))
    return np.stack([values[has_parent], values[roots[has_parent]]])


def _plan_trees(
    num_fingerprints: int, max_distance: int, page_size: int
) -> list[tuple[list[range], list[range]]]:
    """Choose each tree's prefix and remaining bit blocks, aiming for about one page of fingerprints per prefix value."""
    required_bits = (num_fingerprints // page_size).bit_length()
    num_prefix_blocks = next(
        (n for n in (1, 2) if BITS * n // (n + max_distance) >= required_bits), 3
    )
    bounds = [
        BITS * i // (num_prefix_blocks + max_distance)
        for i in range(num_prefix_blocks + max_distance + 1)
    ]
    blocks = list(map(range, bounds, bounds[1:]))
    return [
        (list(prefix), [block for block in blocks if block not in prefix])
        for prefix in combinations(blocks, num_prefix_blocks)
    ]


def _permute_bit_blocks(blocks: Sequence[range]) -> Column:
    """Concatenate the fingerprint's bit blocks in the given order, most significant first."""

    def append_block(code: Column, block: range) -> Column:
        bits = shiftrightunsigned(
            shiftleft("fingerprint", BITS - block.stop), BITS - len(block)
        )
        return shiftleft(code, len(block)).bitwiseOR(bits)

    return reduce(append_block, blocks, lit(0).cast("long"))


def _build_pages(
    fingerprints: DataFrame,
    trees: Sequence[tuple[list[range], list[range]]],
    page_size: int,
) -> DataFrame:
    """Sort each tree's fingerprints in Gray order and split them into pages with masks of their shared bits."""
    masks = [sum(1 << bit for block in prefix for bit in block) for prefix, _ in trees]
    prefix_masks = np.array(masks, np.uint64).view(np.int64)
    ranks = array(
        *(gray_rank(_permute_bit_blocks(prefix + suffix)) for prefix, suffix in trees)
    )
    ranked = fingerprints.select("fingerprint", posexplode(ranks).alias("tree", "rank"))
    ordered = (
        ranked.repartitionByRange("tree", "rank")
        .sortWithinPartitions("tree", "rank")
        .drop("rank")
    )

    def split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_count = 0
        for batch in rebatch(batches, 64 * page_size):
            tree_ids, values = batch["tree"].to_numpy(), batch["fingerprint"].to_numpy()
            page_starts = np.flatnonzero(
                (np.arange(len(tree_ids)) - np.searchsorted(tree_ids, tree_ids))
                % page_size
                == 0
            )
            yield pa.record_batch(
                {
                    "tree": tree_ids[page_starts],
                    "task": np.full(len(page_starts), TaskContext.get().partitionId()),
                    "number": page_count + np.arange(len(page_starts)),
                    "leading": prefix_masks[tree_ids[page_starts]],
                    "ones": np.bitwise_and.reduceat(values, page_starts),
                    "zeros": np.bitwise_and.reduceat(~values, page_starts),
                    "fingerprints": [
                        page.tobytes() for page in np.split(values, page_starts[1:])
                    ],
                }
            )
            page_count += len(page_starts)

    return ordered.mapInArrow(split_into_pages, _PAGES_SCHEMA)


def _find_candidate_page_pairs(
    pages: DataFrame, node_id_limit: int, max_distance: int
) -> DataFrame:
    """Traverse each tree top-down and return the page pairs (`tree`, `left`, `right`) that are not pruned."""
    levels = [pages.select("tree", "leading", "node", "ones", "zeros")]
    for _ in range(FAN_OUT_BITS, (node_id_limit - 1).bit_length(), FAN_OUT_BITS):
        siblings = levels[-1].groupBy(
            "tree", "leading", shiftright("node", FAN_OUT_BITS).alias("node")
        )
        levels.append(
            materialize(
                siblings.agg(
                    bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros")
                )
            )
        )

    diff_bits = "((a.ones & b.zeros) | (a.zeros & b.ones))"
    is_candidate = f"a.node <= b.node AND {diff_bits} & a.leading = 0 AND bit_count({diff_bits}) <= {max_distance}"
    pairs = None
    for nodes in reversed(levels):
        parent = shiftright("node", FAN_OUT_BITS)
        left = nodes.select("tree", parent.alias("left"), struct("*").alias("a"))
        right = nodes.select("tree", parent.alias("right"), struct("*").alias("b"))
        expanded = (
            left.withColumn("right", col("left"))
            if pairs is None
            else pairs.join(left, ["tree", "left"])
        )
        pairs = expanded.join(right, ["tree", "right"]).filter(is_candidate)
        pairs = pairs.selectExpr("tree", "a.node AS left", "b.node AS right")
    return pairs


def _build_tree_levels(leaves: np.ndarray, combine: np.ufunc) -> list[np.ndarray]:
    """Build the levels of a binary tree bottom-up. The number of leaves must be a power of two."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(combine(levels[-1][::2], levels[-1][1::2]))
    return levels


def _common_value(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.where(left == right, left, -1)
