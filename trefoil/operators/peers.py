"""Exact k-nearest-neighbor search for each company's industry peers, using its three pillar scores.

An all-pairs comparison within an industry is quadratic, and one industry may contain most companies.
Large industries are therefore partitioned by a k-d tree into tiles of similar size. Searching a point's
own tile first gives an upper bound on the distance to its neighbors, and only tiles within that radius
are searched next. No other tile can contain a closer point, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from trefoil.functions.numbers import to_hundredths
from trefoil.functions.text import has_text
from trefoil.operators.relational import join_lookup, top_k_per_group, union_all
from trefoil.rules import PILLARS
from trefoil.sources.scratch import materialize
from trefoil.vectors import (
    NeighborPairs,
    find_nearest_neighbors,
    group_indices_by_value,
)

POINTS_PER_TILE = 50_000
POINTS_PER_PATCH = 256
SAMPLES_PER_TILE = 32
# Approximate cap on the sample size a task uses to compute the splits of one region.
MAX_SAMPLES = 1_000_000

_POINT_COLUMNS = ["industry", *PILLARS]
_NEIGHBOURS_SCHEMA = (
    "industry string, environment double, social double, governance double, tile long, "
    "nearest array<struct<squared:double,ticker:string>>"
)

# An arbitrary rotation. Splits use the rotated axes because a split on a pillar axis cannot separate tied scores.
_ROTATION_MATRIX = np.linalg.qr(
    np.sqrt([[2.0, 3.0, 5.0], [19.0, 7.0, 11.0], [13.0, 23.0, 17.0]])
).Q

# Maps each non-leaf region of the k-d tree to its splitting plane (axis, offset). Region 1 is the root, and the
# children of region n are 2n below the plane and 2n + 1 above it.
TreeSplits = dict[int, tuple[int, float]]


def find_pillar_peers(
    ratings: DataFrame, k: int = 5, points_per_tile: int = POINTS_PER_TILE
) -> DataFrame:
    """For each ticker in the scored ratings, find the `k` other tickers in its industry nearest by pillar scores."""
    scored = ratings.filter(has_text("ticker")).select(
        "ticker",
        "industry",
        *(
            to_hundredths(f"{pillar}_score_normalized").alias(pillar)
            for pillar in PILLARS
        ),
    )
    companies = materialize(
        scored.dropna()
        .groupBy("ticker")
        .agg(F.min(struct(*_POINT_COLUMNS)).alias("point"))
        .select("ticker", "point.*")
    )
    # Keep at most k + 1 companies with identical coordinates, which is enough to fill any neighbor list.
    candidates = materialize(
        top_k_per_group(companies, _POINT_COLUMNS, ["ticker"], k + 1, "copy")
    )
    neighbors = _find_nearest_neighbours(candidates, k + 1, points_per_tile)
    peers = F.slice(
        F.filter("nearest", lambda peer: peer["ticker"] != col("ticker")), 1, k
    )
    return (
        join_lookup(companies, neighbors, _POINT_COLUMNS, "inner")
        .select("ticker", "industry", posexplode(peers).alias("place", "peer"))
        .selectExpr(
            "ticker",
            "place + 1L AS rank",
            "industry",
            "peer.ticker AS peer_ticker",
            "sqrt(peer.squared) / 100 AS distance",
        )
    )


def _find_nearest_neighbours(
    candidates: DataFrame, k: int, points_per_tile: int
) -> DataFrame:
    """Return each distinct point with a `nearest` array of its `k` closest candidates, including those at the point."""
    splits = _plan_tiles(candidates.filter("copy = 1"), points_per_tile)
    route = _make_tile_router(candidates.sparkSession, splits)

    def search_own_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.filter(tile["copy"].to_numpy() == 1), tile, k)

    def search_nearby_tile(queries: pa.Table, tile: pa.Table) -> pa.Table:
        return _search_tile(queries, tile, k)

    def route_candidates() -> DataFrame:
        return route(candidates.withColumn("reach", lit(0.0)))

    local_neighbors = (
        route_candidates()
        .groupBy("industry", "tile")
        .applyInArrow(search_own_tile, _NEIGHBOURS_SCHEMA)
    )
    if not splits:
        return local_neighbors.drop("tile")

    local_neighbors = materialize(local_neighbors)
    radius = coalesce(sqrt(get("nearest", k - 1)["squared"]), lit(float("inf"))).alias(
        "reach"
    )
    cross_tile_queries = route(
        local_neighbors.select(*_POINT_COLUMNS, col("tile").alias("home"), radius)
    ).filter("tile != home")
    cross_tile_neighbors = (
        cross_tile_queries.groupBy("industry", "tile")
        .cogroup(route_candidates().groupBy("industry", "tile"))
        .applyInArrow(search_nearby_tile, _NEIGHBOURS_SCHEMA)
    )
    merged = F.slice(sort_array(flatten(collect_list("nearest"))), 1, k)
    return (
        union_all(local_neighbors, cross_tile_neighbors)
        .groupBy(*_POINT_COLUMNS)
        .agg(merged.alias("nearest"))
    )


def _make_tile_router(
    spark: SparkSession, splits: dict[str, TreeSplits]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that replicates each point to every `tile` of its industry within its radius (`reach`)."""
    broadcast_splits = spark.sparkContext.broadcast(splits)

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _coordinates(batch)
            radii = batch["reach"].to_numpy()
            row_indices, tile_ids = [], []
            for industry, indices in group_indices_by_value(batch["industry"]).items():
                for tile_id, matches in _find_overlapping_regions(
                    broadcast_splits.value.get(industry, {}),
                    points[indices],
                    radii[indices],
                ):
                    row_indices.append(indices[matches])
                    tile_ids.append(np.full(len(matches), tile_id))
            yield batch.take(np.concatenate(row_indices)).append_column(
                "tile", pa.array(np.concatenate(tile_ids))
            )

    return lambda points: points.mapInArrow(
        assign_tiles, points.withColumn("tile", lit(0).cast("long")).schema
    )


def _plan_tiles(points: DataFrame, points_per_tile: int) -> dict[str, TreeSplits]:
    """Compute k-d tree splits for oversized industries, repeating until no tile exceeds twice `points_per_tile`."""

    def compute_splits(sample: pa.Table) -> pa.Table:
        leaf_size = max(len(sample) * points_per_tile // sample["count"][0].as_py(), 1)
        planes = _build_kd_splits(
            _coordinates(sample) @ _ROTATION_MATRIX,
            leaf_size,
            sample["tile"][0].as_py(),
        )
        industry = sample["industry"][0].as_py()
        rows = [(industry, region, *plane) for region, plane in planes.items()]
        return (
            pa.table(
                list(map(list, zip(*rows))), ["industry", "region", "axis", "offset"]
            )
            if rows
            else pa.table({})
        )

    splits: dict[str, TreeSplits] = {}
    points = points.select(*_POINT_COLUMNS, lit(0.0).alias("reach"))
    tiled = points.withColumn("tile", lit(1).cast("long"))
    for seed in count():
        oversized_tiles = materialize(
            tiled.groupBy("industry", "tile")
            .count()
            .filter(col("count") > 2 * points_per_tile)
        )
        if oversized_tiles.isEmpty():
            return splits
        sample_size = least(
            col("count") * SAMPLES_PER_TILE / points_per_tile, lit(MAX_SAMPLES)
        )
        is_sampled = pmod(xxhash64(lit(seed), *_POINT_COLUMNS), "count") < sample_size
        samples = (
            tiled.join(oversized_tiles, ["industry", "tile"])
            .filter(is_sampled)
            .groupBy("industry", "tile")
        )
        planes = samples.applyInArrow(
            compute_splits, "industry string, region long, axis long, offset double"
        )
        for industry, region, axis, offset in planes.collect():
            splits.setdefault(industry, {})[region] = axis, offset
        tiled = _make_tile_router(points.sparkSession, splits)(points)


def _coordinates(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([table[pillar].to_numpy() for pillar in PILLARS])


def _build_kd_splits(
    rotated_points: np.ndarray, size: int, region: int = 1
) -> TreeSplits:
    """Recursively split a region at the median, cycling through the axes, until no leaf exceeds `size` points."""
    if len(rotated_points) <= size:
        return {}
    mid = len(rotated_points) // 2
    axis = region.bit_length() % len(PILLARS)
    partitioned = rotated_points[np.argpartition(rotated_points[:, axis], mid)]
    # Split midway between two points. For a point on the plane, floating-point rounding would determine its side.
    plane = axis, float(partitioned[:mid, axis].max() + partitioned[mid, axis]) / 2
    return (
        {region: plane}
        | _build_kd_splits(partitioned[:mid], size, 2 * region)
        | _build_kd_splits(partitioned[mid:], size, 2 * region + 1)
    )


def _find_overlapping_regions(
    splits: TreeSplits, points: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf region's ID with the indices of the points whose search radius overlaps it."""
    rotated_points = points @ _ROTATION_MATRIX
    stack = [(1, np.arange(len(points)))]
    while stack:
        region, indices = stack.pop()
        if not len(indices):
            continue
        if region not in splits:
            yield region, indices
            continue
        axis, offset = splits[region]
        signed_distance = rotated_points[indices, axis] - offset
        stack.append((2 * region, indices[signed_distance < radii[indices]]))
        stack.append((2 * region + 1, indices[signed_distance >= -radii[indices]]))


def _search_tile(query_table: pa.Table, tile: pa.Table, k: int) -> pa.Table:
    """Find each query's `k` nearest neighbors in a tile, using the same two-pass search on sub-tiles (patches)."""
    queries = _coordinates(query_table)
    points = _coordinates(tile)
    splits = _build_kd_splits(points @ _ROTATION_MATRIX, POINTS_PER_PATCH)
    patches = dict(_find_overlapping_regions(splits, points, np.zeros(len(points))))

    def search(radii: np.ndarray) -> tuple[NeighborPairs, np.ndarray]:
        blocks = (
            (indices, patches[patch_id])
            for patch_id, indices in _find_overlapping_regions(splits, queries, radii)
            if patch_id in patches
        )
        neighbors = find_nearest_neighbors(queries, points, k, blocks)
        return neighbors, np.searchsorted(neighbors.query, np.arange(len(queries) + 1))

    neighbors, offsets = search(np.zeros(len(queries)))
    if splits:
        radii = np.full(len(queries), np.inf)
        has_k_neighbors = np.diff(offsets) == k
        radii[has_k_neighbors] = np.sqrt(
            neighbors.distance[offsets[1:][has_k_neighbors] - 1]
        )
        neighbors, offsets = search(radii)
    tickers = tile["ticker"].combine_chunks().take(neighbors.point)
    peers = pa.StructArray.from_arrays(
        [pa.array(neighbors.distance), tickers], ["squared", "ticker"]
    )
    return query_table.select([*_POINT_COLUMNS, "tile"]).append_column(
        "nearest", pa.ListArray.from_arrays(offsets, peers)
    )
