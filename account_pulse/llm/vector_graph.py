"""Proximity graph index for one shard of unit vectors: robust pruning and greedy search (Subramanya et al., 2019).

A graph is stored as a matrix with one adjacency list per row, padded with -1. All operations are
vectorised over batches of nodes or queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_QUERIES_PER_BATCH = 256
_VALUES_PER_BATCH = 2**16
_EXPANSIONS_PER_STEP = 4
# Each beam entry is packed into one integer so that a plain sort orders the beam: 32 bits of distance, the
# node id, and an expanded flag. An empty slot has node id -1, infinite distance and the expanded flag set.
_EMPTY_SLOT = np.int64(np.float32(np.inf).view(np.int32)) << 32 | 0xFFFFFFFF


@dataclass(frozen=True)
class GraphConfig:
    """Graph parameters: maximum ``degree``, search ``beam`` width, and the number of ``medoids`` used as entry points.

    An edge is pruned if a selected neighbour is ``alpha`` times closer to its target. Values above 1
    retain some long-range edges, which let a search traverse the graph in few hops.
    """

    degree: int = 20
    beam: int = 24
    alpha: float = 1.2
    medoids: int = 8


def compute_similarities(
    left: np.ndarray, left_ids: np.ndarray, right: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    """Return the dot product of ``left[left_ids[i]]`` and ``right[right_ids[i]]`` for every ``i``."""
    products = np.empty(len(left_ids), left.dtype)
    batch_size = max(1, _VALUES_PER_BATCH // left.shape[1])
    for start in range(0, len(left_ids), batch_size):
        batch_slice = slice(start, start + batch_size)
        products[batch_slice] = np.einsum(
            "ij,ij->i",
            left.take(left_ids[batch_slice], axis=0),
            right.take(right_ids[batch_slice], axis=0),
        )
    return products


def spherical_k_means(
    vectors: np.ndarray, num_clusters: int, steps: int = 8
) -> np.ndarray:
    """Return up to ``num_clusters`` unit centroids. The first vectors are the seeds, so the input should be shuffled."""
    centroids = vectors[:num_clusters].copy()
    for _ in range(steps):
        sums = centroids * 1e-3
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-30
        )
    return centroids


def find_medoids(vectors: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Return the node nearest each centroid. With a single entry point, a dense cluster could trap every search."""
    return np.unique(
        (vectors @ spherical_k_means(vectors, config.medoids, steps=2).T).argmax(axis=0)
    )


def build_padded_lists(
    row_ids: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Group ``values`` into a matrix of ``num_rows`` rows, padded with -1. ``row_ids`` must be sorted."""
    positions = np.arange(len(row_ids)) - np.searchsorted(row_ids, row_ids)
    padded = np.full((num_rows, positions.max(initial=0) + 1), -1)
    padded[row_ids, positions] = values
    return padded


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping candidates occluded by one already selected."""
    distances = 2 - 2 * np.einsum("ncd,nd->nc", vectors[candidates], vectors[nodes])
    order = np.argsort(np.where(candidates >= 0, distances, np.inf), axis=1)
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    points = vectors[candidates]
    occludes = np.triu(
        points @ points.transpose(0, 2, 1)
        >= (1 - distances / (2 * config.alpha**2))[:, None, :],
        1,
    )

    selected = candidates >= 0
    for position in np.flatnonzero(occludes.any(axis=0).any(axis=1)):
        selected &= ~(selected[:, position, None] & occludes[:, position])
    positions = np.cumsum(selected, axis=1) - 1
    selected &= positions < config.degree
    edges = np.full((len(nodes), config.degree), -1)
    edges[np.nonzero(selected)[0], positions[selected]] = candidates[selected]
    return edges


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    frontiers: list[np.ndarray],
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's nearest nodes found and their similarities. ``frontiers`` holds matrices of distinct entry nodes."""
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    active = np.arange(len(queries))
    # Append a sentinel node for the -1 padding. It has no edges and is marked visited for every query.
    graph = np.pad(graph, [(0, 1), (0, 0)], constant_values=-1)
    stride = len(vectors) + 1
    visited = np.tile(np.arange(stride) == len(vectors), len(queries))
    while len(active):
        unvisited = []
        for frontier in frontiers:
            flat_indices = active[:, None] * stride + frontier
            unvisited.append(~visited.take(flat_indices))
            visited[flat_indices] = True
        unvisited = np.flatnonzero(np.hstack(unvisited))
        candidates = np.hstack(frontiers)
        nodes = candidates.take(unvisited)
        entries = np.full(candidates.shape, _EMPTY_SLOT)
        distances = np.maximum(
            1
            - compute_similarities(
                queries, active[unvisited // candidates.shape[1]], vectors, nodes
            ),
            0,
        )
        entries.ravel()[unvisited] = (
            distances.astype(np.float32).view(np.int32).astype(np.int64) << 32
            | nodes << 1
        )

        best = np.sort(np.hstack([beams[active], entries]), axis=1)[:, :beam_width]
        unexpanded = (best & 1) == 0
        ranks = np.cumsum(unexpanded, axis=1)
        to_expand = unexpanded & (ranks <= _EXPANSIONS_PER_STEP)
        beams[active] = best | to_expand
        selected = np.full((_EXPANSIONS_PER_STEP, len(active)), -1)
        still_active = ranks[:, -1] > 0
        selected[ranks[to_expand] - 1, np.nonzero(to_expand)[0]] = (
            best[to_expand].astype(np.int32) >> 1
        )
        active = active[still_active]
        frontiers = list(graph.take(selected[:, still_active], axis=0))
    return beams.astype(np.int32) >> 1, 1 - (beams >> 32).astype(np.int32).view(
        np.float32
    )


def build_graph(vectors: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Insert nodes in batches of doubling size: search for candidates, prune them, and add reverse edges."""
    medoids = find_medoids(vectors, config)
    graph = np.full((len(vectors), config.degree), -1)
    pending = np.setdiff1d(np.arange(len(vectors)), medoids)
    while len(pending):
        batch, pending = np.split(
            pending, [min(len(vectors) - len(pending), _QUERIES_PER_BATCH)]
        )
        neighbours, _ = greedy_search(
            vectors,
            graph,
            vectors[batch],
            [np.tile(medoids, (len(batch), 1))],
            config.beam,
        )
        graph[batch] = edges = robust_prune(vectors, batch, neighbours, config)

        sources = batch[np.nonzero(edges >= 0)[0]]
        targets = edges[edges >= 0]
        order = np.lexsort(
            [-compute_similarities(vectors, sources, vectors, targets), targets]
        )
        affected, row_ids = np.unique(targets[order], return_inverse=True)
        candidates = np.hstack(
            [
                graph[affected],
                build_padded_lists(row_ids, sources[order], len(affected))[
                    :, : config.degree // 2
                ],
            ]
        )
        for start in range(0, len(affected), _QUERIES_PER_BATCH):
            batch_slice = slice(start, start + _QUERIES_PER_BATCH)
            graph[affected[batch_slice]] = robust_prune(
                vectors, affected[batch_slice], candidates[batch_slice], config
            )
    return graph


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    seed_nodes: np.ndarray,
    min_similarity: float,
    config: GraphConfig,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query batch's slice and a boolean mask of the nodes found at or above ``min_similarity``.

    A greedy search from the medoids and the query's ``seed_nodes`` finds the initial matches. A breadth-first
    search then expands through every node in range, so results are not limited by the beam width. It treats
    edges as undirected, because pruning leaves no edges from a dense cluster to a nearby outlier.
    """
    medoids = find_medoids(vectors, config)
    num_nodes = len(vectors)
    edge_src = np.nonzero(graph >= 0)[0]
    edge_dst = graph[graph >= 0]
    targets, sources = np.divmod(
        np.sort(
            np.append(edge_src * num_nodes + edge_dst, edge_dst * num_nodes + edge_src)
        ),
        num_nodes,
    )
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch_slice = slice(start, start + _QUERIES_PER_BATCH)
        batch = queries[batch_slice]
        entry_points = [np.tile(medoids, (len(batch), 1)), seed_nodes[batch_slice]]
        nodes, similarities = greedy_search(
            vectors, graph, batch, entry_points, config.beam
        )
        query_ids = np.nonzero(similarities >= min_similarity)[0]
        nodes = nodes[similarities >= min_similarity]
        in_range, visited = np.zeros((2, num_nodes, len(batch)), bool)
        while len(query_ids):
            in_range[nodes, query_ids] = visited[nodes, query_ids] = True
            edge_mask = np.isin(sources, nodes, kind="table")
            neighbours, offsets = np.unique(targets[edge_mask], return_index=True)
            # Propagate each source node's bitset of matching queries to its target nodes.
            query_bits = np.bitwise_or.reduceat(
                np.packbits(in_range, axis=1)[sources[edge_mask]], offsets
            )
            unvisited = (
                np.unpackbits(query_bits, axis=1, count=len(batch)).view(bool)
                & ~visited[neighbours]
            )
            visited[neighbours] |= unvisited
            positions, query_ids = np.divmod(np.flatnonzero(unvisited), len(batch))
            is_match = (
                compute_similarities(batch, query_ids, vectors, neighbours[positions])
                >= min_similarity
            )
            query_ids = query_ids[is_match]
            nodes = neighbours[positions[is_match]]
        yield batch_slice, in_range.T
