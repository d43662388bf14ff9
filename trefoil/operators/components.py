"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode

from trefoil.operators.relational import join_lookup
from trefoil.sources.scratch import materialize
from trefoil.vectors import rebatch

EDGES_PER_BLOCK = 1_000_000


def find_connected_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    `edges` has two columns of the same orderable type: a node and a smaller parent. The result keeps
    their names. The smallest node of each component has no output row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which roughly halve every path per iteration. Between iterations, each task also
    applies path compression locally within each block of its edges.
    """
    column_names = edges.columns
    edges = edges.toDF("node", "parent")

    def compress_partition_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, links_per_block):
            for start in range(0, len(table), links_per_block):
                yield _compress_paths(table.slice(start, links_per_block))

    while True:
        edges = materialize(edges)
        coalesced = edges.coalesce(edges.count() // links_per_block + 1)
        edges = materialize(
            coalesced.mapInArrow(compress_partition_paths, edges.schema).distinct()
        )
        if _is_star_forest(edges):
            return edges.toDF(*column_names)
        edges = _link_to_min_parent(materialize(_link_to_grandparents(edges)))


def merge_roots(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Union the sets of each pair in place (union-find), so `roots` maps each element to its set's smallest member."""
    while (roots_differ := roots[pairs[0]] != roots[pairs[1]]).any():
        pairs = roots[pairs[:, roots_differ]]
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    """Point each edge at its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return join_lookup(edges, grandparents, ["parent"]).selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and link its other parents to that parent."""
    with_min_parent = join_lookup(edges, _get_min_parents(edges), ["node"])
    return with_min_parent.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()


def _compress_paths(edges: pa.Table) -> pa.RecordBatch:
    """Return equivalent edges that point each node at the smallest node connected to it within this block."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    node_ids = pc.unique(endpoints).sort()
    roots = np.arange(len(node_ids))
    merge_roots(roots, pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1))
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.record_batch(
        {"node": node_ids.take(non_roots), "parent": node_ids.take(roots[non_roots])}
    )
