"""NumPy and Arrow helpers for processing a block of vectors within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distances are computed in tiles of this many queries and points (4 MB), which fit in the CPU cache.
QUERY_TILE_SIZE = 256
POINT_TILE_SIZE = 2048
# Candidates are pruned to the top k per query above this count, so ties cannot exhaust memory.
MAX_CANDIDATE_PAIRS = 250_000
# Sums of squares between this value and its reciprocal neither overflow nor underflow in float32.
_FLOAT32_SAFE_LIMIT = 1e30

# Row indices of a set of queries and of the points to search for them.
Scope = tuple[np.ndarray, np.ndarray]


class NeighborPairs(NamedTuple):
    """Query and point row indices, with the squared distance of each pair."""

    query: np.ndarray
    point: np.ndarray
    distance: np.ndarray

    @classmethod
    def concat(cls, parts: Iterable[NeighborPairs]) -> NeighborPairs:
        """Concatenate zero or more sets of pairs."""
        empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def take(self, indexer: np.ndarray) -> NeighborPairs:
        """Select pairs by index array or boolean mask."""
        return NeighborPairs(*(column[indexer] for column in self))

    def best(self, k: int) -> NeighborPairs:
        """Return each query's `k` nearest pairs sorted by distance, breaking ties by lowest point index."""
        sorted_pairs = self.take(np.lexsort((self.point, self.distance, self.query)))
        return sorted_pairs.take(cumulative_counts(sorted_pairs.query) < k)


def rebatch(batches: Iterable[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine Arrow batches into tables of about `target_rows` rows."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists or packed vectors to a float64 matrix."""
    return to_native_dtype_matrix(column).astype(np.float64)


def to_native_dtype_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Like `to_matrix`, but preserve the column's dtype. The result may be read-only."""
    if column.type in (pa.binary(), pa.large_binary()):
        return _unpack_vectors(column)
    return (
        pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)
    )


def pack_vectors(matrix: np.ndarray) -> pa.BinaryArray:
    """Losslessly encode each float32 or float64 row as one binary value. Equal rows produce equal bytes.

    Spark copies and compares binary values in bulk, but arrays element by element. The encoding uses 32-bit
    words: a header with the row's length and item size, a bitmap marking its nonzero words, then those words.
    """
    # Adding zero normalizes -0.0 to 0.0.
    matrix = np.ascontiguousarray(matrix) + 0.0
    words = matrix.view(np.uint32)
    is_nonzero, width = words != 0, words.shape[1]
    bitmap = np.packbits(np.pad(is_nonzero, ((0, 0), (0, -width % 32))), axis=1).view(
        np.uint32
    )
    headers = np.hstack(
        [np.full((len(words), 1), width * 16 + matrix.itemsize, np.uint32), bitmap]
    )
    output_mask = np.hstack([np.ones(headers.shape, bool), is_nonzero])
    offsets = np.append(0, 4 * np.count_nonzero(output_mask, axis=1).cumsum()).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.hstack([headers, words])[output_mask]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def _unpack_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    width, itemsize = divmod(int(np.frombuffer(column[0].as_py(), np.uint32)[0]), 16)
    words = np.zeros((len(column), width), np.uint32)
    for rows in _iter_slices(len(column), QUERY_TILE_SIZE):
        chunk = pa.concat_arrays(pa.chunked_array(column[rows]).chunks).cast(
            pa.binary()
        )
        offsets = np.frombuffer(chunk.buffers()[1], np.int32, len(chunk) + 1) // 4
        packed = np.frombuffer(chunk.buffers()[2], np.uint32, offsets[-1])
        header_idx = offsets[:-1, None] + np.arange(1 + (width + 31) // 32)
        is_nonzero = np.unpackbits(
            packed[header_idx[:, 1:]].view(np.uint8), axis=1, count=width
        ).view(bool)
        words[rows][is_nonzero] = np.delete(packed, header_idx.ravel())
    return words.view(f"f{itemsize}")


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def factorize_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode a column as integer codes, one per distinct value."""
    return pc.index_in(column, pc.unique(column)).to_numpy().astype(np.int64)


def group_indices_by_value(
    column: pa.Array | pa.ChunkedArray,
) -> dict[object, np.ndarray]:
    """Map each non-null value to its row indices in ascending order."""
    values = column.to_pandas()
    return values.groupby(values).indices


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode matrix rows as integer codes, one per distinct row."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    return (
        pa.Array.from_buffers(row_type, len(matrix), buffers)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def cumulative_counts(codes: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each entry's value."""
    order = np.argsort(codes, kind="stable")
    counts = np.empty(len(codes), np.int64)
    counts[order] = np.arange(len(codes)) - np.searchsorted(codes[order], codes[order])
    return counts


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the squared L2 norm of each row in float64."""
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def rowwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise squared distances. Equal inputs give bit-identical results, which preserves ties."""
    return np.square(np.subtract(left, right, dtype=np.float64)).sum(axis=-1)


def iter_distance_blocks(
    queries: np.ndarray, points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield query slices with their squared distances to all points, via matmul, accurate to `rounding_error_bound`."""
    points = np.asarray(points, np.float64)
    point_norms = squared_norms(points)
    for rows in _iter_slices(
        len(queries),
        QUERY_TILE_SIZE if len(points) <= POINT_TILE_SIZE else QUERY_TILE_SIZE // 4,
    ):
        query_block = np.asarray(queries[rows], np.float64)
        distances = (query_block * -2) @ points.T
        distances += point_norms
        distances += squared_norms(query_block)[:, None]
        yield rows, distances


def rounding_error_bound(query_norms: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Bound the rounding error of matmul-based distances near the given distance for each query."""
    return 1e-11 * (query_norms + np.abs(distances))


def find_nearest_neighbors(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    scopes: Iterable[Scope],
    groups: np.ndarray | None = None,
    within: np.ndarray | float = np.inf,
) -> NeighborPairs:
    """Return each query's exact `k` nearest neighbors among the points in its scopes, sorted by distance.

    If `groups` gives a code per point, only the nearest point in each group is eligible. Points whose
    squared distance exceeds a query's `within` threshold may be omitted.
    """
    top_k = NeighborPairs.concat([])
    for pairs in _iter_candidate_pairs(queries, points, k, scopes, groups, within):
        for rows in _iter_slices(len(pairs.query), QUERY_TILE_SIZE):
            pairs.distance[rows] = rowwise_squared_distances(
                queries[pairs.query[rows]], points[pairs.point[rows]]
            )
        pairs = NeighborPairs.concat([top_k, pairs])
        if groups is not None:
            pairs = pairs.best(len(points))
            pairs = pairs.take(
                cumulative_counts(pairs.query * len(points) + groups[pairs.point]) == 0
            )
        top_k = pairs.best(k)
    return top_k


def find_nearest_indices(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the index of each query's nearest point, resolving near-ties with exact distances."""
    nearest = np.empty(len(queries), np.int64)
    norms = squared_norms(queries)
    for rows, distances in iter_distance_blocks(queries, points):
        nearest[rows], min_distances = distances.argmin(axis=1), distances.min(axis=1)
        is_near_min = (
            distances
            <= (min_distances + rounding_error_bound(norms[rows], min_distances))[
                :, None
            ]
        )
        for row in np.flatnonzero(is_near_min.sum(axis=1) > 1):
            ties = np.flatnonzero(is_near_min[row])
            nearest[rows.start + row] = ties[
                rowwise_squared_distances(
                    queries[rows.start + row], points[ties]
                ).argmin()
            ]
    return nearest


def _iter_candidate_pairs(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    scopes: Iterable[Scope],
    groups: np.ndarray | None,
    within: np.ndarray | float,
) -> Iterator[NeighborPairs]:
    """Yield bounded batches of candidates with approximate distances, covering each query's top `k` and all ties.

    The `k`-th smallest distance in any tile is an upper bound on the query's overall top-`k` distances.
    """
    query_norms = squared_norms(queries)
    point_norms = squared_norms(points)
    bounds = within + rounding_error_bound(query_norms, within)
    candidates, pair_count = [], 0

    def prune_candidates() -> NeighborPairs:
        return NeighborPairs.concat(
            pairs.take(pairs.distance <= bounds[pairs.query]) for pairs in candidates
        )

    for scope_query_idx, scope_point_idx in scopes:
        for point_idx in (
            scope_point_idx[rows]
            for rows in _iter_slices(len(scope_point_idx), POINT_TILE_SIZE)
        ):
            scaled_points = np.multiply(points[point_idx], -2, dtype=np.float64).T
            active_idx = _prefilter_queries(
                queries,
                query_norms,
                bounds,
                scope_query_idx,
                scaled_points,
                point_norms[point_idx],
            )
            for query_idx in (
                active_idx[rows]
                for rows in _iter_slices(len(active_idx), QUERY_TILE_SIZE)
            ):
                tile = np.asarray(queries[query_idx], np.float64) @ scaled_points
                tile += point_norms[point_idx]
                tile += query_norms[query_idx, None]
                has_candidates = tile.min(axis=1) <= bounds[query_idx]
                query_idx = query_idx[has_candidates]
                tile = tile[has_candidates]
                kth = _kth_smallest(
                    tile, k, None if groups is None else groups[point_idx]
                )
                bounds[query_idx] = np.minimum(
                    bounds[query_idx],
                    kth + rounding_error_bound(query_norms[query_idx], kth),
                )
                tile_rows, tile_cols = np.nonzero(tile <= bounds[query_idx, None])
                candidates.append(
                    NeighborPairs(
                        query_idx[tile_rows],
                        point_idx[tile_cols],
                        tile[tile_rows, tile_cols],
                    )
                )
                pair_count += len(tile_rows)
                if pair_count > max(MAX_CANDIDATE_PAIRS, 2 * k * len(queries)):
                    yield prune_candidates()
                    candidates, pair_count = [], 0
    yield prune_candidates()


def _prefilter_queries(
    queries: np.ndarray,
    query_norms: np.ndarray,
    bounds: np.ndarray,
    query_idx: np.ndarray,
    scaled_points: np.ndarray,
    point_norms: np.ndarray,
) -> np.ndarray:
    """Filter `query_idx` to queries that may have a point within their distance bound, using float32 estimates."""
    norms = query_norms[query_idx]
    bounds = bounds[query_idx]
    if (
        queries.dtype != np.float32
        or np.isinf(bounds).all()
        or max(norms.max(), point_norms.max()) > _FLOAT32_SAFE_LIMIT
    ):
        return query_idx
    scaled_points = scaled_points.astype(np.float32)
    point_norms = point_norms.astype(np.float32)
    min_distances = norms.copy()
    for rows in _iter_slices(len(query_idx), 2 * QUERY_TILE_SIZE):
        tile = scaled_points.T @ queries[query_idx[rows]].T
        tile += point_norms[:, None]
        min_distances[rows] += tile.min(axis=0)
    rtol = 4 * (queries.shape[1] + 4) * float(np.finfo(np.float32).eps)
    return query_idx[
        min_distances
        <= bounds + rtol * (norms + np.abs(bounds)) + 1 / _FLOAT32_SAFE_LIMIT
    ]


def _kth_smallest(tile: np.ndarray, k: int, groups: np.ndarray | None) -> np.ndarray:
    """Return each row's `k`-th smallest value (inf if fewer than `k`), counting only each column group's minimum."""
    if groups is not None:
        order = np.argsort(groups)
        tile = np.minimum.reduceat(
            tile[:, order], np.unique(groups[order], return_index=True)[1], axis=1
        )
    return (
        np.partition(tile, k - 1, axis=1)[:, k - 1]
        if tile.shape[1] >= k
        else np.full(len(tile), np.inf)
    )


def _iter_slices(num_rows: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, num_rows, step))
