import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridbook.llm import embeddings
from gridbook.llm.embeddings import dedup_embeddings
from gridbook.llm.queries import embedding_groups
from gridbook.operators.rows import create_small_df
from tests.llm.odd_rows import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force_groups(rows, min_cosine):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors.astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    component_ids = ids
    while not np.array_equal(
        component_ids,
        propagated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1),
    ):
        component_ids = propagated_ids
    return zip(
        ids.tolist(),
        (adjacency.sum(axis=1) - 1).tolist(),
        component_ids.tolist(),
        (component_ids == ids).tolist(),
    )


@pytest.mark.parametrize(
    "size, block_dimensions, tile_rows, coarsest_grid",
    [(64, 8, 1024, 8), (64, 8, 100, 8), (10, 4, 16, 1), (3, 2, 8, 1)],
)
def test_groups_match_brute_force(
    spark, monkeypatch, size, block_dimensions, tile_rows, coarsest_grid
):
    monkeypatch.setattr(embeddings, "COARSEST_GRID", coarsest_grid)
    rng = np.random.default_rng(size)
    centroids = rng.standard_normal((40, size))
    borderline_vectors = centroids[
        rng.integers(0, 40, 300)
    ] + 0.27 * rng.standard_normal((300, size))
    dense_cluster = centroids[0] + 0.01 * rng.standard_normal((100, size))
    vectors = np.vstack(
        [
            borderline_vectors,
            dense_cluster,
            np.tile(centroids[1], (50, 1)),
            4 * centroids,
        ]
    )
    rows = [
        (int(vec_id), vector.tolist(), int(vec_id % 5 == 0))
        for vec_id, vector in zip(rng.permutation(490), vectors)
    ]
    options = {
        "within": ["label"],
        "block_dimensions": block_dimensions,
        "tile_rows": tile_rows,
    }
    result_df = dedup_embeddings(
        create_small_df(spark, rows, VECTOR_SCHEMA), 0.93, **options
    )
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), brute_force_groups(rows, 0.93))


def test_range_join_finds_all_neighbors_and_prunes_most_comparisons(monkeypatch):
    left, right = np.rint(
        np.random.default_rng(1).normal(0, embeddings.UNIT / 8, (2, 2000, 8))
    )
    max_sq_distance = 0.14 / 8 * embeddings.UNIT**2
    comparison_counts = []
    original_within_budget = embeddings._within_budget

    def within_budget_spy(left_points, right_points, budget):
        comparison_counts.append(len(left_points) * len(right_points))
        return original_within_budget(left_points, right_points, budget)

    monkeypatch.setattr(embeddings, "_within_budget", within_budget_spy)
    pairs = [
        pair
        for indices in embeddings._range_join(left, right, max_sq_distance, 64)
        for pair in zip(*indices)
    ]
    neighbor_mask = [
        ((right - point) ** 2).sum(axis=1) <= max_sq_distance for point in left
    ]
    assert pairs and sorted(pairs) == list(zip(*np.nonzero(neighbor_mask)))
    assert sum(comparison_counts) < len(left) * len(right) / 3


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    isolated_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0, 0.0, 0.0], 1),
    ]
    connected_rows = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [3e38, 1e30], 1),
        (6, [1e-44, 0.0], 1),
    ]
    vectors_df = add_conflicting_columns(
        create_small_df(spark, isolated_rows + connected_rows, VECTOR_SCHEMA)
    )
    rows = check_and_drop_conflicting_columns(
        dedup_embeddings(vectors_df, 0.93, within=["label"])
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows] + [
        (vec_id, 3, 5, vec_id == 5) for vec_id, _, _ in connected_rows
    ]
    assert_rows_equal(
        [tuple(row[name] for name in RESULT_COLUMNS) for row in rows], expected
    )


def test_handles_empty_input(spark):
    assert dedup_embeddings(create_small_df(spark, [], VECTOR_SCHEMA), 0.9).count() == 0


def test_embedding_groups_on_sample_data(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(sample_dir / "embeddings.parquet").to_pylist()
    ]
    assert_rows_equal(
        embedding_groups(spark, str(sample_dir)), brute_force_groups(rows, 0.93)
    )
