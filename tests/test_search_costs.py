"""Tests for memory usage and data transfer in vector search, using synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import records, measure_peak_memory_mb
from trefoil import vectors
from trefoil.retrieval.blocks import BlockSizes, compare_blocks
from trefoil.sources.scratch import materialize

SMALL_BLOCKS = BlockSizes(questions=1500, chunks=800)


def random_vectors(count, dimensions, seed=0):
    return (
        np.random.default_rng(seed).normal(size=(count, dimensions)).astype(np.float32)
    )


def make_embeddings_df(spark, id_column, matrix):
    return spark.createDataFrame(
        pa.table(
            {id_column: np.arange(len(matrix)), "embedding": vectors.to_lists(matrix)}
        )
    )


@pytest.mark.parametrize("kind", [np.float32, np.float64])
def test_packing_is_lossless_and_encodes_equal_vectors_identically(kind):
    matrix = (
        np.random.default_rng(0).normal(size=(700, 45))
        * (random_vectors(700, 45, seed=1) > 0)
    ).astype(kind)
    matrix[0], matrix[1] = 0.0, -0.0
    packed = pa.chunked_array(
        [vectors.pack_vectors(matrix[:300]), vectors.pack_vectors(matrix[300:])]
    )
    assert packed[0] == packed[1] != packed[2]
    assert np.array_equal(vectors.to_native_dtype_matrix(packed[1:]), matrix[1:])
    assert np.array_equal(
        vectors.to_native_dtype_matrix(packed.chunk(1)[7:]), matrix[307:]
    )


@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (1e-3, 100), (1e-25, 0), (1e25, 0)]
)
def test_float32_prefilter_keeps_all_nearest_neighbors(scale, offset):
    queries, points = (
        random_vectors(300, 24, seed) * np.float32(scale) + np.float32(offset)
        for seed in (0, 1)
    )
    scopes = [
        (np.arange(300), point_indices)
        for point_indices in np.split(np.arange(300), 10)
    ]
    distances = np.square(queries[:, None].astype(float) - points).sum(axis=2)
    neighbors = vectors.find_nearest_neighbors(
        queries, points, 3, scopes, within=np.sort(distances)[:, 2]
    )
    assert np.array_equal(
        neighbors.point, np.argsort(distances, kind="stable")[:, :3].ravel()
    )


def test_peak_memory_is_bounded_with_millions_of_ties():
    queries = np.zeros((1500, 16), np.float32)
    points = np.sign(random_vectors(2000, 16))
    scopes = [
        (np.arange(1500), point_indices)
        for point_indices in np.split(np.arange(2000), 10)[::-1]
    ]
    neighbors, peak_mb = measure_peak_memory_mb(
        lambda: vectors.find_nearest_neighbors(queries, points, 5, scopes)
    )
    assert neighbors.point.tolist() == [0, 1, 2, 3, 4] * 1500
    assert peak_mb < 60


def test_small_question_set_is_compared_with_all_chunks_in_bounded_blocks(spark):
    def get_block_length(questions, chunks):
        return pa.table({"length": [len(chunks)]})

    questions, chunks = (
        spark.range(0, size, numPartitions=1).selectExpr("id", "0 AS zone")
        for size in (60, 25_000)
    )
    lengths = [
        length
        for (length,) in compare_blocks(
            questions, chunks, get_block_length, "length long"
        ).collect()
    ]
    assert sum(lengths) == 25_000 and max(lengths) <= vectors.POINT_TILE_SIZE
