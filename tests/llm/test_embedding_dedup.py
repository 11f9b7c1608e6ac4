"""Tests for lattice hashing and near-duplicate vector search, checked against brute force."""

import numpy as np
import pytest

from cupel.frames import create_local_df
from cupel.llm import lattice
from cupel.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from tests.llm.corpus import collect_sorted_by_id, with_conflicting_columns


def table(spark, pairs):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_similar_vectors(vectors, cosine, rng):
    direction = rng.standard_normal(vectors.shape)
    direction = normalize_vectors(
        direction - vectors * (direction * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * direction


def test_decoded_points_are_nearest_e8_lattice_points():
    points = np.random.default_rng(1).uniform(-4, 4, (2000, 8))
    nearest = lattice.nearest_points(points)
    assert lattice.roots().shape == (240, 8)
    assert (
        not (nearest.sum(axis=1) % 2).any()
        and not ((nearest - nearest[:, :1]) % 1).any()
    )
    assert ((points - nearest) @ lattice.roots().T).max() <= 1


def test_cell_assignment_is_independent_of_batching():
    vectors = normalize_vectors(np.random.default_rng(2).standard_normal((300, 48)))
    lattice_hash = lattice.tune_lattice_hash(10**7, 0.9, 0.9, probes=3, cell_rows=250)
    unbatched_cells = np.concatenate(
        [lattice_hash.cells(vector[None]) for vector in vectors]
    )
    assert (
        lattice_hash.blocks == 2
        and (lattice_hash.cells(vectors) == unbatched_cells).all()
    )


@pytest.mark.parametrize("cell_rows", [250, 1])
def test_high_recall_at_threshold_without_false_positives(spark, cell_rows):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.standard_normal((1200, 64)))
    similar_vectors = [
        make_similar_vectors(base_vectors[:800], 0.9001, rng),
        make_similar_vectors(base_vectors[800:], 0.8999, rng),
    ]
    vectors = np.vstack([base_vectors, *similar_vectors])
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors)), SearchConfig(cell_rows=cell_rows)
    )
    link_counts = np.array(
        [row.n_links for row in collect_sorted_by_id(result_df)]
    ).reshape(2, 1200)
    assert link_counts.max() == 1 and (link_counts[0] == link_counts[1]).all()
    assert link_counts[0, :800].mean() >= 0.98 and not link_counts[0, 800:].any()


def test_skewed_cells_and_transitive_chains_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centre, *chain = normalize_vectors(rng.standard_normal((2, 32)))
    for _ in range(15):
        chain.append(make_similar_vectors(chain[-1], 0.93, rng))
    cluster = make_similar_vectors(np.tile(centre, (150, 1)), 0.95, rng)
    vectors = np.vstack(
        [cluster, cluster[:10], 3 * cluster[:5], chain, rng.standard_normal((99, 32))]
    )
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    reachable = np.linalg.matrix_power(adjacency, 32)
    config = SearchConfig(recall=1 - 1e-7, slice_rows=25)
    rows = collect_sorted_by_id(
        find_near_duplicate_vectors(table(spark, enumerate(vectors)), config)
    )
    assert [row.n_links for row in rows] == (adjacency.sum(axis=1) - 1).tolist()
    assert [row.component_id for row in rows] == reachable.argmax(axis=1).tolist()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    pairs = [
        *enumerate(invalid_vectors * 2),
        (20, [1e-200, 0.0]),
        (21, [1e200, 0.0]),
        (21, [1e200, 0.0]),
    ]
    pairs += [
        (22, [1.0, -0.0]),
        (23, [1.0, 0.0]),
        (30, [1.0, 0, 0, 0]),
        (31, [9.0, 3, 3, 1]),
    ]
    config = SearchConfig(recall=1 - 1e-7)
    rows = collect_sorted_by_id(
        find_near_duplicate_vectors(table(spark, [*pairs, (None, [-1.0, 0.0])]), config)
    )
    assert [tuple(row) for row in rows] == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 4, 20, vec_id == 20) for vec_id in (20, 21, 21, 22, 23)),
        *((vec_id, 1, 30, vec_id == 30) for vec_id in (30, 31)),
        (None, 0, None, True),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []
