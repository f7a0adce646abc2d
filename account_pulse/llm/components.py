"""Distributed connected components for an edge list of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from account_pulse.llm.scratch import Materializer
from account_pulse.llm.tasks import Batches, coalesce_batches, map_batches
from account_pulse.operators.joins import join_facts

EDGE_SCHEMA = "a long, b long"

_EDGES_PER_BATCH = 2_000_000


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with its component's minimum node, given edges ``src[i]``-``dst[i]``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a minimal star forest: each non-root id (``a``) points to its component's minimum (``b``)."""
    ids, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = ids[
        label_components(len(ids), node_indices[: len(src)], node_indices[len(src) :])
    ]
    return pa.record_batch(
        [pa.array(endpoints[ids != roots], pa.int64()) for endpoints in (ids, roots)],
        ["a", "b"],
    )


def _contract_edges(links: Batches) -> Batches:
    for batch in coalesce_batches(links, _EDGES_PER_BATCH):
        yield to_star_edges(batch["a"].to_numpy(), batch["b"].to_numpy())


def connected_components(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Given edges ``a``-``b`` between non-null ids, return each id (``a``) with its component's minimum id (``b``).

    The minimum id has no row of its own. Edges are undirected and may be duplicated. Each iteration contracts
    each task's edges into stars and then applies pointer jumping, which at least halves path lengths.
    Edges are partitioned by their larger endpoint and the join on the smaller endpoint is salted, so a
    component of any size stays distributed across all tasks.
    """
    links = map_batches(links.select("a", "b"), _contract_edges, EDGE_SCHEMA)
    while True:
        star_edges = materialize(
            map_batches(links.hint("rebalance", "a"), _contract_edges, EDGE_SCHEMA)
        )
        # Converged when no source id appears more than once across both endpoint columns.
        endpoints = star_edges.select(posexplode(array("b", "a")).alias("points", "id"))
        if (
            endpoints.groupBy("id")
            .agg((F.max("points") * count("*")).alias("uses"))
            .where("uses > 1")
            .isEmpty()
        ):
            return star_edges
        parents = star_edges.groupBy(col("a").alias("b")).agg(
            F.min("b").alias("onward")
        )
        links = join_facts(star_edges, parents, "left", "a", keys=["b"]).select(
            "a", coalesce("onward", "b").alias("b")
        )


def with_components(
    members: DataFrame, star_edges: DataFrame, id_col: str
) -> DataFrame:
    """Replace ``original``, the row's representative id in the edge list, with ``component_id`` and ``kept``."""
    roots = star_edges.select(
        col("a").alias("original"), col("b").alias("component_id")
    )
    component_id = coalesce("component_id", "original")
    return join_facts(members, roots, "left", id_col, keys=["original"]).select(
        *members.drop("original").columns,
        component_id.alias("component_id"),
        col(id_col).eqNullSafe(component_id).alias("kept"),
    )
