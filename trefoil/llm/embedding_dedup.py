"""Near-duplicate detection for embeddings: p-stable LSH finds candidates, and exact cosine similarity verifies them.

A pair is counted only in the first hash table where it collides, so each task can emit per-vector counts and a
spanning forest, and the pairs themselves are never shuffled. Three optimizations make dense clusters cost about
the same as other rows:

- Identical vectors are deduplicated up front and carry a row count.
- Vectors within half the threshold angle of a hot bucket's centre form a *clique*. By the triangle inequality
  they all match each other, so they are counted without pairwise comparison.
- Hot buckets are split into tiles, and the tile pairs are distributed across tasks.

Each hash table needs its own copy of the vectors, and larger inputs need more tables, so the tables are processed
in batches. Each pass materializes its matches and releases its shuffle files, keeping disk usage linear in the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from trefoil.llm.stable_hashing import PStableLSH
from trefoil.operators.components import find_connected_components, merge_roots
from trefoil.operators.relational import join_lookup, union_all
from trefoil.sources.scratch import materialize, releasing_shuffles
from trefoil.vectors import (
    group_indices_by_value,
    to_lists,
    to_matrix,
    factorize_values,
)

THRESHOLD = 0.93
RECALL = 0.999
TILE_SIZE = 1024
TABLES_PER_PASS = 3
# Maximum number of hot buckets that get a clique, largest first. The rest are compared by tile, with the same result.
MAX_CLIQUES = 256
SAMPLES_PER_HOT_BUCKET = 512
# Small buckets are batched into groups of about this many vectors before being sent to Python workers.
VECTORS_PER_GROUP = 2048

_NO_CLIQUE = -1


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    within: str | None = None,
    recall: float = RECALL,
    seed: int = 0,
    tile_size: int = TILE_SIZE,
    tables_per_pass: int = TABLES_PER_PASS,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vectors` (`vec_id`, `embedding`).

    Two rows are linked only if their double-precision cosine similarity is at least `threshold`. A pair at the
    threshold is found with probability `recall` regardless of input size. More similar pairs are more likely to be
    found, and identical vectors always are. If `within` is set, both rows must have the same non-null value in that
    column. `component_id` is the smallest id in the connected component, and that row is marked as `kept`.
    `tile_size` and `tables_per_pass` limit memory and disk usage without affecting the result.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, are never linked. Neither
    are vectors of different dimensions. Duplicate rows are linked to each other. A null id never identifies a
    component, and is kept only if its component has no non-null id. Other columns are ignored. Empty input
    produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and tables_per_pass > 0):
        raise ValueError(
            "expected 0 < threshold <= 1, 0 < recall < 1 and tables_per_pass > 0"
        )
    df = vectors.select(
        "vec_id", "embedding", (col(within) if within else lit(0)).alias("scope")
    )
    is_valid = expr(
        "scope IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    hash_parts = (
        lpad(F.hex(xxhash64(lit(salt), "scope", "embedding")), 16, "0")
        for salt in ("high", "low")
    )
    df = df.withColumn("node", when(is_valid, unhex(concat(*hash_parts))))
    with releasing_shuffles(vectors.sparkSession):
        id_to_node = materialize(df.select("vec_id", "node", "scope"))
        scope_sizes = id_to_node.groupBy("scope").agg(
            count_distinct("node").alias("nodes")
        )
        lsh = PStableLSH.tuned(
            threshold, recall, scope_sizes.agg(F.max("nodes")).first()[0] or 0, seed
        )
        nodes = _with_cliques(
            materialize(_with_lsh_buckets(_distinct_nodes(df), lsh)),
            threshold,
            tile_size,
        )

        entries = _assign_tiles(nodes, min(lsh.tables, tables_per_pass), tile_size)
        passes = (
            entries.filter(col("table").isin(*table_ids))
            for table_ids in batched(range(lsh.tables), tables_per_pass)
        )
        matches = union_all(
            *(
                materialize(_compare(pass_entries, lsh, threshold))
                for pass_entries in passes
            )
        )

    # Invalid vectors have a null join key. Exclude them from the join so they don't skew a single partition.
    labelled = join_lookup(
        id_to_node.filter("node IS NOT NULL"), _linked_nodes(nodes, matches), ["node"]
    )
    labelled = labelled.unionByName(
        id_to_node.filter("node IS NULL"), allowMissingColumns=True
    )
    result = labelled.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(first_id, vec_id) AS component_id",
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _distinct_nodes(df: DataFrame) -> DataFrame:
    """Deduplicate valid vectors per scope, adding `dimension`, row count (`copies`) and minimum id (`first_id`)."""
    by_node = df.filter("node IS NOT NULL").groupBy("node")
    first_values = (first(name).alias(name) for name in ("scope", "embedding"))
    nodes = by_node.agg(
        *first_values, count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    return nodes.withColumn("dimension", size("embedding"))


def _linked_nodes(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each `node` whose rows have links, with `n_links` and its component's minimum id (`first_id`)."""
    by_clique = nodes.filter(col("clique") != _NO_CLIQUE).groupBy("scope", "clique")
    cliques = by_clique.agg(
        F.min("node").alias("hub"), F.sum("copies").alias("clique_rows")
    )
    nodes = join_lookup(nodes, cliques, ["scope", "clique"])
    edges = matches.select("node", "parent").union(nodes.select("node", "hub"))
    components = find_connected_components(edges.filter("node != parent").distinct())
    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    linked = join_lookup(
        join_lookup(nodes, match_counts, ["node"]), components, ["node"]
    ).selectExpr(
        "node",
        "first_id",
        "coalesce(parent, node) AS root",
        "coalesce(clique_rows, copies) - 1 + coalesce(partners, 0) AS n_links",
    )
    linked = linked.filter("n_links > 0")
    return join_lookup(
        linked.drop("first_id"),
        linked.groupBy("root").agg(F.min("first_id").alias("first_id")),
        ["root"],
    )


def _to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(column)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def _with_lsh_buckets(nodes: DataFrame, lsh: PStableLSH) -> DataFrame:
    """Add a `buckets` column with one bucket per hash table, namespaced by scope."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_dimension(batches):
            yield batch.append_column(
                "buckets", to_lists(lsh.buckets(_to_unit_vectors(batch["embedding"])))
            )

    hashed = nodes.mapInArrow(
        hash_batches, f"{nodes.schema.toDDL()}, buckets array<long>"
    )
    return hashed.withColumn(
        "buckets", transform("buckets", lambda bucket: xxhash64("scope", bucket))
    )


def _rebatch_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of at most `VECTORS_PER_GROUP` rows that share the same `dimension`."""
    for batch in batches:
        for start in range(0, len(batch), VECTORS_PER_GROUP):
            chunk = batch.slice(start, VECTORS_PER_GROUP)
            yield from map(
                chunk.take, group_indices_by_value(chunk["dimension"]).values()
            )


def _with_cliques(nodes: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Add a `clique` column: the index of the first hot bucket centre within half the threshold angle of the node."""
    centres = _hot_bucket_centres(
        nodes.withColumn("bucket", col("buckets")[0]), tile_size
    )
    if not centres:
        return nodes.withColumn("clique", lit(_NO_CLIQUE))
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def assign_cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_dimension(batches):
            unit_vectors = _to_unit_vectors(batch["embedding"])
            cliques = np.full(len(batch), _NO_CLIQUE)
            for clique_id, centre in reversed(list(enumerate(centres))):
                if len(centre) == unit_vectors.shape[1]:
                    cliques[
                        unit_vectors @ centre > min_cosine * np.linalg.norm(centre)
                    ] = clique_id
            yield batch.append_column("clique", pa.array(cliques))

    return materialize(
        nodes.mapInArrow(assign_cliques, f"{nodes.schema.toDDL()}, clique long")
    )


def _hot_bucket_centres(nodes: DataFrame, tile_size: int) -> list[np.ndarray]:
    """Estimate the centres of the largest buckets using sample medians, which are robust to outliers."""

    def compute_centre(sample: pa.Table) -> pa.Table:
        median = np.median(_to_unit_vectors(sample["embedding"]), axis=0, keepdims=True)
        return sample.select(["count", "bucket"])[:1].append_column(
            "centre", to_lists(median)
        )

    hot_buckets = nodes.groupBy("bucket").count().filter(col("count") > tile_size)
    hot_buckets = materialize(
        hot_buckets.orderBy(desc("count"), "bucket").limit(MAX_CLIQUES)
    )
    if hot_buckets.isEmpty():
        return []
    samples = nodes.join(hot_buckets, "bucket").filter(
        pmod(xxhash64("node"), "count") < SAMPLES_PER_HOT_BUCKET
    )
    centres = samples.groupBy("dimension", "bucket").applyInArrow(
        compute_centre, "count long, bucket long, centre array<double>"
    )
    return [np.array(row["centre"]) for row in sorted(centres.collect(), reverse=True)]


def _assign_tiles(nodes: DataFrame, tables_per_pass: int, tile_size: int) -> DataFrame:
    """Explode nodes to one row per hash table and, in hot buckets, per (`tile`, `other`) pair to compare.

    A hot bucket's largest clique is its `core`. Core tiles are numbered last and are not compared with each other.
    """
    entries = nodes.select("*", posexplode("buckets").alias("table", "bucket")).drop(
        "buckets", "first_id"
    )
    core = F.max(when(col("clique") != _NO_CLIQUE, struct("count", "clique")))
    core_size = coalesce(core["count"], lit(0))
    buckets = entries.groupBy("bucket", "clique").count().groupBy("bucket")
    buckets = buckets.agg(
        core["clique"].alias("core"),
        ceil(core_size / tile_size).alias("core_tiles"),
        ceil((F.sum("count") - core_size) / tile_size).alias("tiles"),
    )
    entries = join_lookup(
        entries, buckets.filter("tiles > 1 OR core_tiles > 0"), ["bucket"]
    )
    entries = entries.fillna({"tiles": 1, "core_tiles": 0}).selectExpr(
        *entries.drop("core", "tiles", "core_tiles").columns,
        "if(clique = core, tiles + pmod(xxhash64(node), core_tiles), pmod(xxhash64(node), tiles)) AS tile",
        "if(clique = core, tiles, tiles + core_tiles) AS others",
    )
    entries = entries.filter("others > 0").withColumn(
        "other", explode(sequence(lit(0), col("others") - 1))
    )
    cell_key = xxhash64("bucket", least("tile", "other"), greatest("tile", "other"))
    num_groups = nodes.count() * tables_per_pass // VECTORS_PER_GROUP + 1
    group_key = when(
        expr("tile = 0 AND other = 0"), pmod(cell_key, lit(num_groups))
    ).otherwise(cell_key)
    return entries.withColumns({"cell": cell_key, "group": group_key}).drop(
        "bucket", "others"
    )


def _compare(entries: DataFrame, lsh: PStableLSH, threshold: float) -> DataFrame:
    """Compare candidates per group and return each linked node's `parent` and its count of newly matched rows."""

    def compare_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        unit_vectors = _to_unit_vectors(group["embedding"])
        cell, table, tile, other_tile, copies = (
            group[c].to_numpy() for c in ("cell", "table", "tile", "other", "copies")
        )
        cell_order = np.argsort(cell, kind="stable")
        similar_pairs = [np.empty((2, 0), np.int64)]
        for rows in np.split(cell_order, np.flatnonzero(np.diff(cell[cell_order])) + 1):
            if len(rows) > 1:
                left = rows[tile[rows] <= other_tile[rows]]
                right = rows[tile[rows] >= other_tile[rows]]
                is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
                i, j = np.nonzero(
                    np.triu(is_similar, 1)
                    if tile[rows[0]] == other_tile[rows[0]]
                    else is_similar
                )
                similar_pairs.append(np.stack([left[i], right[j]]))

        pairs = np.hstack(similar_pairs)
        scopes = factorize_values(group["scope"])[pairs]
        cliques = group["clique"].to_numpy()[pairs]
        no_shared_clique = (cliques[0] != cliques[1]) | (cliques[0] == _NO_CLIQUE)
        pairs = _filter_first_collisions(
            pairs[:, (scopes[0] == scopes[1]) & no_shared_clique],
            unit_vectors,
            table,
            lsh,
        )
        match_counts = np.bincount(
            pairs.ravel(), copies[pairs[::-1].ravel()], len(group)
        ).astype(np.int64)
        roots = np.arange(len(group))
        merge_roots(roots, pairs)
        linked = np.flatnonzero(match_counts)
        nodes = group["node"]
        return pa.table(
            {
                "node": nodes.take(linked),
                "parent": nodes.take(roots[linked]),
                "partners": match_counts[linked],
            }
        )

    return entries.groupBy("dimension", "group").applyInArrow(
        compare_group, "node binary, parent binary, partners long"
    )


def _filter_first_collisions(
    pairs: np.ndarray, unit_vectors: np.ndarray, table: np.ndarray, lsh: PStableLSH
) -> np.ndarray:
    """Keep only the pairs that do not collide in an earlier hash table."""
    is_paired = np.bincount(pairs.ravel(), minlength=len(unit_vectors)) > 0
    buckets = np.zeros((lsh.tables, len(unit_vectors)), np.int64)
    buckets[:, is_paired] = lsh.buckets(unit_vectors[is_paired]).T
    for table_id, bucket in enumerate(buckets[: table.max()]):
        pairs = pairs[
            :, (bucket[pairs[0]] != bucket[pairs[1]]) | (table[pairs[0]] <= table_id)
        ]
    return pairs
