"""Tests for graph-based embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from account_pulse.llm import vector_cells
from account_pulse.llm.components import label_components
from account_pulse.llm.embedding_duplicates import (
    EmbeddingSearchConfig,
    find_embedding_duplicate_groups,
)
from account_pulse.llm.vector_cells import ProductQuantizer, DenseClusters
from account_pulse.llm.vector_graph import (
    GraphConfig,
    build_graph,
    range_search,
    robust_prune,
)
from tests.helpers import make_df, collect_rows
from tests.llm.samples import with_conflicting_columns


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_with_similarity(random, vectors, cosine):
    orthogonal = random.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, rows, element_type="double"):
    return with_conflicting_columns(
        make_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def run_search_and_brute_force(spark, vectors, search):
    actual = collect_rows(
        find_embedding_duplicate_groups(
            make_embeddings_df(spark, enumerate(vectors.tolist())), search
        )
    )
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    _, n_links, roots, _, recall = map(np.array, zip(*actual))
    return (
        n_links,
        roots,
        recall[0],
        adjacency.sum(axis=1),
        label_components(len(vectors), *np.nonzero(adjacency)),
    )


def test_robust_prune_keeps_one_edge_per_direction():
    angles = np.radians([0, 10, 12, 30, -20])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    edges = robust_prune(
        vectors, np.array([0]), np.array([[3, -1, 2, 4, 1]]), GraphConfig(degree=3)
    )
    assert edges.tolist() == [[1, 4, -1]]


def test_range_search_from_medoids_is_not_limited_by_beam_width():
    random = np.random.default_rng(1)
    config = GraphConfig()
    base_vectors = normalize_vectors(random.normal(size=(1000, 32)))
    vectors = random.permutation(
        np.vstack(
            [
                base_vectors,
                make_vectors_with_similarity(random, base_vectors[[0] * 300], 0.99),
            ]
        )
    )
    queries = make_vectors_with_similarity(random, base_vectors[:200], 0.97)
    graph = build_graph(vectors, config)
    batches = range_search(vectors, graph, queries, np.full((200, 1), -1), 0.9, config)
    actual = np.vstack([in_range for _, in_range in batches])
    expected = queries @ vectors.T >= 0.9
    assert graph.shape == (1300, config.degree) and not (actual & ~expected).any()
    assert (
        actual[0].sum() >= 0.9 * expected[0].sum() > 250
        and actual[1:].sum() >= 0.95 * expected[1:].sum()
    )


def test_multiple_codebooks_yield_more_cells_than_training_vectors():
    vectors = normalize_vectors(np.random.default_rng(2).normal(size=(5000, 16)))
    cells = ProductQuantizer.fit(vectors[:300], count=10_000).nearest(
        vectors, overlap=3
    )
    assert len(np.unique(cells)) > 3000 and all(
        len(set(assigned_cells)) == 3 for assigned_cells in cells
    )


def test_handles_near_threshold_pairs_and_cluster_larger_than_shard(spark, at_scale):
    random = np.random.default_rng(3)
    base_vectors = normalize_vectors(random.normal(size=(1200, 48)))
    above_threshold = make_vectors_with_similarity(random, base_vectors[:300], 0.90001)
    below_threshold = make_vectors_with_similarity(
        random, base_vectors[300:600], 0.89999
    )
    cluster = make_vectors_with_similarity(random, base_vectors[[-1] * 700], 0.995)
    vectors = np.vstack(
        [
            base_vectors,
            above_threshold * 7,
            below_threshold,
            cluster,
            cluster[[0] * 200],
        ]
    )
    n_links, roots, recall, true_links, true_roots = run_search_and_brute_force(
        spark, vectors, EmbeddingSearchConfig(shard_size=200)
    )
    assert (n_links <= true_links).all() and (true_roots[roots] == true_roots).all()
    assert n_links[:300].mean() >= 0.95 and (n_links[:300] == n_links[1200:1500]).all()
    assert (
        n_links.sum() >= 0.99 * true_links.sum()
        and (roots[-900:] == 1199).all()
        and recall >= 0.95
    )


def test_dense_clusters_are_fully_connected_with_no_cross_cluster_edges():
    random = np.random.default_rng(5)
    centroids = normalize_vectors(random.normal(size=(2, 48)))
    centroids = np.vstack(
        [centroids, make_vectors_with_similarity(random, centroids[:1], 0.85)]
    )
    vectors = np.vstack(
        [
            make_vectors_with_similarity(random, centroids[[0, 0, 1, 2] * 40], cosine)
            for cosine in (0.999, 0.976, 0.97, 0.93)
        ]
    )
    vectors = random.permutation(vectors)
    cluster_ids = DenseClusters.fit(
        [vectors, normalize_vectors(random.normal(size=(50, 8)))], 0.9, least_size=30
    ).holding(vectors)
    members = vectors[cluster_ids >= 0]
    cluster_ids = cluster_ids[cluster_ids >= 0]
    assert set(cluster_ids) == {0, 1} and len(members) > 200
    assert ((members @ members.T >= 0.9) == (cluster_ids[:, None] == cluster_ids)).all()


@pytest.mark.parametrize(
    "cosine, size",
    [(0.99, 3000), (0.96, 1500)],
    ids=["a crowd", "too wide for a crowd"],
)
def test_multi_shard_cluster_retains_internal_and_boundary_edges(
    spark, at_scale, cosine, size
):
    random = np.random.default_rng(6)
    base_vectors = normalize_vectors(random.normal(size=(1000, 48)))
    boundary_vectors = make_vectors_with_similarity(
        random, base_vectors[[0] * 30], 0.91
    )
    duplicates = make_vectors_with_similarity(random, base_vectors[[0] * size], cosine)
    vectors = np.vstack([base_vectors, boundary_vectors, duplicates, duplicates[:10]])
    n_links, roots, recall, true_links, true_roots = run_search_and_brute_force(
        spark, vectors, EmbeddingSearchConfig(shard_size=150)
    )
    assert (
        (n_links <= true_links).all()
        and (true_roots[roots] == true_roots).all()
        and (roots[1030:] == 0).all()
    )
    assert n_links[1000:1030].sum() >= 0.9 * true_links[1000:1030].sum() > 0
    assert n_links.sum() >= 0.95 * true_links.sum() and recall >= 0.95


def test_handles_all_vectors_in_one_dense_cluster(spark):
    vectors = make_vectors_with_similarity(
        np.random.default_rng(7), np.eye(16)[[0] * 200], 0.999
    )
    groups_df = find_embedding_duplicate_groups(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        EmbeddingSearchConfig(shard_size=20),
    )
    assert collect_rows(groups_df) == [
        (vec_id, 199, 0, vec_id == 0, 1) for vec_id in range(200)
    ]


def test_audit_reports_low_recall_and_wider_search_restores_it(spark, caplog):
    random = np.random.default_rng(4)
    base_vectors = normalize_vectors(random.normal(size=(500, 48)))
    vectors = np.vstack(
        [base_vectors, make_vectors_with_similarity(random, base_vectors, 0.905)]
    )
    low_recall_options = {"overlap": 1, "shard_size": 25, "fit_sample": 100}
    n_links, _, recall, *_ = run_search_and_brute_force(
        spark, vectors, EmbeddingSearchConfig(**low_recall_options, widenings=0)
    )
    assert (
        recall == pytest.approx(n_links.mean())
        and recall < 0.8
        and "audited recall" in caplog.text
    )
    assert (
        run_search_and_brute_force(
            spark, vectors, EmbeddingSearchConfig(**low_recall_options)
        )[0].mean()
        >= 0.95
    )


def test_dense_cluster_does_not_inflate_audited_recall(spark):
    random = np.random.default_rng(8)
    base_vectors = normalize_vectors(random.normal(size=(600, 48)))
    duplicates = make_vectors_with_similarity(random, base_vectors[:40], 0.905)
    cluster = make_vectors_with_similarity(random, base_vectors[[-1] * 1300], 0.999)
    config = EmbeddingSearchConfig(
        overlap=1, shard_size=25, fit_sample=300, widenings=0
    )
    n_links, _, recall, *_ = run_search_and_brute_force(
        spark, np.vstack([base_vectors, duplicates, cluster]), config
    )
    assert recall == pytest.approx(n_links[:40].mean()) and recall < 0.9


def test_audit_sample_scales_with_table_size(spark):
    random = np.random.default_rng(9)
    base_vectors = normalize_vectors(random.normal(size=(2500, 48)))
    vectors = np.vstack(
        [base_vectors, make_vectors_with_similarity(random, base_vectors, 0.905)]
    )
    config = EmbeddingSearchConfig(
        overlap=1, shard_size=250, fit_sample=20, audit_sample=1, widenings=0
    )
    n_links, _, recall, *_ = run_search_and_brute_force(spark, vectors, config)
    assert recall == pytest.approx(n_links.mean(), abs=0.2)


def test_two_codebooks_use_higher_initial_overlap(spark, monkeypatch):
    monkeypatch.setattr(vector_cells, "_CENTROIDS_PER_BOOK", 32)
    random = np.random.default_rng(10)
    base_vectors = normalize_vectors(random.normal(size=(1000, 64)))
    vectors = np.vstack(
        [base_vectors, make_vectors_with_similarity(random, base_vectors, 0.905)]
    )
    config = EmbeddingSearchConfig(shard_size=40, fit_sample=200, widenings=0)
    assert run_search_and_brute_force(spark, vectors, config)[0].mean() >= 0.95


def test_handles_edge_case_vectors_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, start=100),
        *[(1, [1.0, 0.0])] * 2,
        (2, [1.0, 0.0]),
        (3, [1e300, 1e299]),
        (4, [1e-320, 0.0]),
        (5, [-1.0, 0.0]),
        (6, [1.0, 0.0, 0.0]),
        (7, [2.0, 0.1, 0.0]),
        (None, [1.0, 0.0]),
    ]
    assert collect_rows(
        find_embedding_duplicate_groups(make_embeddings_df(spark, rows)).drop("recall")
    ) == [
        (None, 0, None, True),
        *[(1, 3, 1, True)] * 2,
        *((vec_id, 3, 1, False) for vec_id in (2, 3, 4)),
        (5, 0, 5, True),
        (6, 1, 6, True),
        (7, 1, 6, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(100, 112)),
    ]


def test_handles_empty_input_and_single_vector(spark):
    assert (
        find_embedding_duplicate_groups(make_embeddings_df(spark, [])).collect() == []
    )
    assert collect_rows(
        find_embedding_duplicate_groups(
            make_embeddings_df(spark, [(9, [0.5])], "float")
        )
    ) == [(9, 0, 9, True, 1)]
