"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a different slice of their MinHash signatures. A tree node is then a
run of adjacent rows, and a document's nearest neighbours are the adjacent rows with the longest common
prefix. The band width is adaptive: a short prefix is enough to yield candidates in sparse regions,
while regions crowded with boilerplate or copies require a longer one.
Trees are range-partitioned evenly, so a crowded region is spread over many tasks.

Neighbour pairs do not cover all pairs in a crowded node, so such nodes are also emitted whole for exact comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    lpad,
    sequence,
    substring,
    unhex,
    xxhash64,
)

from account_pulse.llm.components import EDGE_SCHEMA, to_star_edges
from account_pulse.llm.tasks import (
    Batches,
    as_matrix,
    coalesce_batches,
    map_batches,
    splitmix64,
)
from account_pulse.operators.partitioning import get_shuffle_partitions

# Nodes at a range partition boundary are treated as crowded. This minimum size keeps them rare.
_MIN_ROWS_PER_RANGE = 50_000
# Drop a candidate if its sketch agreement is this many standard deviations below that expected at the threshold.
_SKETCH_MARGIN = 5.0


@dataclass(frozen=True)
class LshForestConfig:
    """A forest of ``trees`` trees of ``depth`` signature values, with about ``neighbours`` candidates per row in each.

    With the defaults, the probability that a pair with similarity 0.75 shares no prefix of length
    ``least_depth`` in any tree is 2 in a million.
    """

    trees: int = 24
    depth: int = 10
    least_depth: int = 3
    neighbours: int = 16
    seed: int = 0

    @property
    def values(self) -> int:
        return self.trees * self.depth


def compute_sketch(signature: np.ndarray) -> bytes:
    """Pack two bits per signature value: enough to estimate similarity, and small enough to copy to every tree."""
    return np.packbits([signature & 1, signature & 2], axis=1).tobytes()


def find_candidate_edges(
    signatures_df: DataFrame, config: LshForestConfig, threshold_percent: int
) -> DataFrame:
    """Return edges ``a``-``b`` connecting all candidates among rows of ``doc_id``, ``signature`` and ``sketch``.

    Edges flagged ``crowded`` connect all rows of a crowded node through a node hash that is the same in every
    partition. A collision with a document id only adds candidates. The other edges connect similar neighbours.
    """
    key_bytes = 2 * config.depth
    leaves = signatures_df.select(
        "*", explode(sequence(lit(0), lit(config.trees - 1))).alias("tree")
    ).select(
        "tree",
        substring("signature", col("tree") * key_bytes + 1, key_bytes).alias("key"),
        "doc_id",
        "sketch",
    )
    # Prefixing the key with the tree number lets Spark's sorter resolve most comparisons on the leading bytes.
    path = concat(unhex(lpad(F.hex("tree"), 4, "0")), "key")
    leaves = leaves.select(path.alias("path"), "doc_id", "sketch")
    # Break ties between equal paths differently in each tree.
    sort_keys = ["path", xxhash64("path", "doc_id")]
    num_ranges = max(
        1,
        min(
            get_shuffle_partitions(signatures_df),
            signatures_df.count() * config.trees // _MIN_ROWS_PER_RANGE,
        ),
    )

    match_prob = (1 + 3 * threshold_percent / 100) / 4
    max_mismatches = config.values * (1 - match_prob) + _SKETCH_MARGIN * math.sqrt(
        config.values * match_prob * (1 - match_prob)
    )

    def generate_edges(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, _MIN_ROWS_PER_RANGE):
            paths = as_matrix(batch["path"], "u2")
            left, right = find_candidate_pairs(paths, config)
            sketches = as_matrix(batch["sketch"], "u1").reshape(len(batch), 2, -1)
            diff_bits = sketches[left] ^ sketches[right]
            is_plausible = (
                np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 1]).sum(axis=1)
                <= max_mismatches
            )
            ids = batch["doc_id"].to_numpy()
            crowded_rows, node_hashes = find_crowded_rows(paths, config)
            yield _marked(
                to_star_edges(ids[left[is_plausible]], ids[right[is_plausible]]),
                crowded=False,
            )
            yield _marked(to_star_edges(ids[crowded_rows], node_hashes), crowded=True)

    sorted_leaves = leaves.repartitionByRange(
        num_ranges, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return map_batches(sorted_leaves, generate_edges, f"{EDGE_SCHEMA}, crowded boolean")


def _marked(edges: pa.RecordBatch, crowded: bool) -> pa.RecordBatch:
    return edges.append_column("crowded", pa.array(np.full(len(edges), crowded)))


def find_crowded_rows(
    paths: np.ndarray, config: LshForestConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and node hashes for sorted paths whose ``least_depth`` node has over ``neighbours`` rows.

    The first and last nodes may extend beyond these paths, so they are included regardless of size.
    """
    prefixes = paths[:, : config.least_depth + 1]
    node_indices = np.append(0, np.cumsum((prefixes[1:] != prefixes[:-1]).any(axis=1)))
    is_crowded = np.bincount(node_indices) > config.neighbours
    is_crowded[[0, -1]] = True
    row_indices = np.flatnonzero(is_crowded[node_indices])
    node_hashes = np.zeros(len(row_indices), np.uint64)
    for values in prefixes[row_indices].T:
        node_hashes = splitmix64(node_hashes + values)
    return row_indices, node_hashes.view(np.int64)


def find_candidate_pairs(
    paths: np.ndarray, config: LshForestConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate pairs as row indices into sorted paths (a tree number followed by signature values).

    A row's depth is that of its deepest node containing at least ``neighbours`` other rows, with a minimum
    of ``least_depth``. Its candidates are the rows of that node up to ``neighbours`` positions away.
    """
    window = config.neighbours
    adjacent_lcp = (
        np.cumprod(paths[1:] == paths[:-1], axis=1, dtype=np.int8).sum(axis=1) - 1
    )
    padded_lcp = np.pad(adjacent_lcp, window, constant_values=-1)
    node_depths = sliding_window_view(padded_lcp, window).min(axis=1)
    depths = np.maximum(
        sliding_window_view(node_depths, window + 1).max(axis=1), config.least_depth
    )

    rows = np.arange(len(adjacent_lcp))
    lcp = adjacent_lcp
    left_indices = []
    right_indices = []
    for distance in range(1, window + 1):
        rows = rows[lcp >= config.least_depth]
        lcp = lcp[lcp >= config.least_depth]
        selected = (
            rows[lcp >= np.minimum(depths[rows], depths[rows + distance])]
            if distance > 1
            else rows
        )
        left_indices.append(selected)
        right_indices.append(selected + distance)
        lcp = np.minimum(lcp, padded_lcp[window + rows + distance])
    return np.concatenate(left_indices), np.concatenate(right_indices)
