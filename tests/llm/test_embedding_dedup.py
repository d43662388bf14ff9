import math

import numpy as np
import pytest

from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    collect_by_id,
    brute_force_components,
    with_conflicting_columns,
)
from trefoil.llm import embedding_dedup, queries
from trefoil.llm.embedding_dedup import find_near_duplicate_vectors
from trefoil.llm.stable_hashing import PStableLSH

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("table_size", [100, 10**5, 10**8])
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(table_size):
    rng = np.random.default_rng(0)
    lsh = PStableLSH.tuned(0.93, 0.999, table_size)
    vectors = normalize_vectors(rng.standard_normal((4000, 64)))
    buckets = lsh.buckets(vectors)
    assert (buckets == lsh.buckets(rotate_vectors(vectors, 0.93, rng))).any(
        axis=1
    ).mean() > 0.995
    assert (buckets[1:] == buckets[:-1]).mean() < 2000 / table_size
    assert (buckets[:7] == lsh.buckets(vectors[:7])).all()


def test_links_and_components_match_brute_force_with_tiled_dense_clusters(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((400, 32)))
    chain = [base_vectors[:1]]
    for _ in range(15):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    cluster_core = rotate_vectors(np.repeat(base_vectors[1:2], 150, axis=0), 0.99, rng)
    below_threshold = rotate_vectors(base_vectors[30:90], 0.929, rng)
    cluster_border = rotate_vectors(np.repeat(base_vectors[1:2], 60, axis=0), 0.98, rng)
    parts = [
        base_vectors,
        *chain,
        cluster_core,
        cluster_border,
        np.repeat(cluster_core[:1], 200, axis=0),
        3 * base_vectors[2:30],
        below_threshold,
    ]
    matrix = rng.permutation(np.vstack(parts)).astype(np.float32)
    labels = rng.choice(2, len(matrix), p=[0.85, 0.15])
    vectors_df = spark.createDataFrame(
        list(zip(range(len(matrix)), matrix.tolist(), labels.tolist())), VECTORS_SCHEMA
    )
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")

    unit_vectors = normalize_vectors(matrix.astype(np.float64))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(matrix), dtype=bool)
    )
    expected = {
        n: {
            "vec_id": n,
            "n_links": adjacency[n].sum(),
            "component_id": root,
            "kept": n == root,
        }
        for n, root in brute_force_components(
            range(len(matrix)), np.argwhere(adjacency).tolist()
        ).items()
    }
    assert (
        collect_by_id(
            find_near_duplicate_vectors(
                vectors_df, within="label", tile_size=25, tables_per_pass=99
            ),
            "vec_id",
        )
        == expected
    )
    assert (
        collect_by_id(queries.embedding_duplicates(spark, str(tmp_path)), "vec_id")
        == expected
    )


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((200, 32)))
    matrix = np.vstack(
        [
            base_vectors,
            rotate_vectors(np.repeat(base_vectors[:1], 5000, axis=0), 0.99, rng),
        ]
    )
    vectors_df = spark.createDataFrame(
        [(n, vector, 0) for n, vector in enumerate(matrix.tolist())], VECTORS_SCHEMA
    )
    original_compare = embedding_dedup._compare
    entries_per_table = []

    def count_and_compare(entries, lsh, threshold):
        entries_per_table.append(entries.count() / lsh.tables)
        return original_compare(entries, lsh, threshold)

    monkeypatch.setattr(embedding_dedup, "_compare", count_and_compare)
    duplicates_df = find_near_duplicate_vectors(vectors_df, tile_size=100).filter(
        "n_links > 0"
    )
    assert collect_row_counts(duplicates_df, "n_links", "component_id") == {
        (5000, 0): 5001
    }
    assert sum(entries_per_table) < 1.5 * len(matrix)
    assert max(entries_per_table) < sum(entries_per_table) / 3


def test_handles_invalid_vectors_null_labels_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0], 2),
        (4, [1.0, 2.0, 0.0], 1),
    ]
    expected_singletons = {(vec_id, 0, vec_id, True): 1 for vec_id, _, _ in rows}
    rows += [
        (5, [1e38, 2e38], 1),
        (6, [1e-40, 2e-40], 1),
        (6, [1e-40, 2e-40], 1),
        (None, [1.0, 2.1], 1),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    expected_duplicates = {
        (5, 3, 5, True): 1,
        (6, 3, 5, False): 2,
        (None, 3, 5, False): 1,
    }
    assert (
        collect_row_counts(find_near_duplicate_vectors(vectors_df, within="label"))
        == expected_singletons | expected_duplicates
    )
    assert find_near_duplicate_vectors(vectors_df.limit(0)).collect() == []
