import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flagfall.llm.embeddings import (
    IndexSettings,
    embedding_components,
    measure_edge_recall,
)
from flagfall.sources.workspace import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    find_connected_components,
    add_duplicate_and_null_ids,
)
from tests.support import make_df, collect_rows


def table(spark, rows):
    embeddings_df = make_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).coalesce(3)
    return embeddings_df.select(
        "*", *(lit(0).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def brute_force_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(2000, 32))
    vectors = np.concatenate(
        [base_vectors, base_vectors + 0.32 * rng.normal(size=base_vectors.shape)]
    )
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    exact_degrees = brute_force_adjacency_matrix(vectors).sum(axis=1)
    result_df = materialize(
        embedding_components(embeddings_df, settings=IndexSettings(cell_size=8))
    )

    actual_degrees = np.array([row.n_links for row in sorted(result_df.collect())])
    assert 1000 < exact_degrees.sum() < 3000 and np.all(actual_degrees <= exact_degrees)
    assert actual_degrees.sum() >= 0.97 * exact_degrees.sum()
    recall = measure_edge_recall(embeddings_df, result_df, block_size=150)
    assert recall == pytest.approx(
        actual_degrees[::20].sum() / exact_degrees[::20].sum()
    )


def test_meets_recall_target_with_small_training_sample(spark):
    rng, cosine = np.random.default_rng(3), 0.9501
    base_vectors, orthogonal_vectors = np.linalg.qr(
        rng.normal(size=(5000, 64, 2))
    ).Q.transpose(2, 0, 1)
    vectors = np.concatenate(
        [
            base_vectors,
            cosine * base_vectors + math.sqrt(1 - cosine**2) * orthogonal_vectors,
        ]
    )
    # Each of the two subspaces gets 50 centroids, with only four training vectors per centroid.
    settings = IndexSettings(sample_size=200, cell_size=4)
    result_df = embedding_components(
        table(spark, enumerate(vectors.tolist())), settings=settings
    )
    assert result_df.filter("n_links = 1").count() >= settings.recall * len(vectors)


def test_splits_skewed_cell_without_missing_or_duplicate_edges(spark, as_if_large):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(600, 16))
    dense_cluster = base_vectors[7] + 0.03 * rng.normal(size=(300, 16))
    vectors = rng.permutation(
        np.concatenate(
            [base_vectors, dense_cluster, dense_cluster[:40], [base_vectors[9]] * 30]
        )
    )
    adjacency = brute_force_adjacency_matrix(vectors)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    settings = IndexSettings(recall=1.0, tile_size=40)
    result_df = embedding_components(
        table(spark, enumerate(vectors.tolist())), settings=settings
    )
    assert sorted(collect_rows(result_df)) == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1.1e-300],
        [1.0, 1.0, 0.0],
        [2.0],
        [3.0],
        [-1.0],
    ]
    embeddings_df = table(
        spark, add_duplicate_and_null_ids([*enumerate(valid_vectors + invalid_vectors)])
    )
    rows = sorted(collect_rows(embedding_components(embeddings_df)))
    expected_prefix = [
        (0, 2, 0, True),
        (1, 2, 0, False),
        (2, 2, 0, False),
        (3, 0, 3, True),
    ]
    assert rows[:6] == [*expected_prefix, (4, 1, 4, True), (5, 1, 4, False)]
    assert rows[6:] == [(i, 0, i, True) for i in range(6, 19)]


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(table(spark, [])).collect() == []
