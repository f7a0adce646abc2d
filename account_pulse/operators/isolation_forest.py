"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) as a Spark job.

Anomalous accounts take fewer random splits to isolate. Spark draws a small sample for each tree
and builds the trees on executors; the fixed-size forest is then broadcast to score every account
in Arrow batches. All randomness comes from seeded hashes, so results are independent of row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pandas_udf,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from account_pulse.config import DEFAULT_SEED
from account_pulse.operators.ranking import with_row_number
from account_pulse.sources.workspace import checkpoint_eagerly

TREE_COUNT = 100
SAMPLE_SIZE = 256

# Fraction of accounts to flag as anomalous.
CONTAMINATION = Decimal("0.05")

# Expected candidates per tree as a multiple of the sample size; the probability of too few is below 1e-30.
_OVERSAMPLING = 2

_HASH_BITS = 53


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees in heap layout, one per row: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Branches that end early are padded with nodes that always route left, so every traversal takes
    the same number of steps. ``path_length`` is defined for the leaf level.
    """

    features: tuple[str, ...]
    account_count: int
    sample_size: int
    split_feature: np.ndarray
    split_value: np.ndarray
    path_length: np.ndarray


def expected_path_length(size: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``size`` rows."""
    if size <= 2:
        return float(max(size - 1, 0))
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def _max_tree_depth(sample_size: int) -> int:
    return math.ceil(math.log2(max(sample_size, 2)))


def _uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 64 - _HASH_BITS) / float(
        2**_HASH_BITS
    )


def sample_tree_candidates(
    features: DataFrame,
    account_count: int,
    tree_count: int,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Oversample candidate accounts for each ``tree``, with a pseudorandom sampling key in ``lot``.

    A key is generated for every account-tree pair. Pairs are filtered before the shuffle, so the
    shuffle size does not grow with the number of accounts.
    """
    return (
        features.withColumn("tree", explode(sequence(lit(0), lit(tree_count - 1))))
        .withColumn("lot", _uniform_hash(lit(seed), "account_id", "tree"))
        .where(col("lot") * account_count < _OVERSAMPLING * sample_size)
    )


def fit(
    features: DataFrame,
    columns: Sequence[str],
    seed: int = DEFAULT_SEED,
    tree_count: int = TREE_COUNT,
) -> IsolationForest:
    """Fit a forest on the given non-null columns of a DataFrame with one row per ``account_id``."""
    columns = list(columns)
    account_count = features.count()
    sample_size = min(account_count, SAMPLE_SIZE)
    max_depth = _max_tree_depth(sample_size)
    split_count = 2**max_depth - 1
    expected_path_lengths = [
        expected_path_length(size) for size in range(sample_size + 1)
    ]

    # The UDFs are closures so that this package does not need to be installed on executors.
    def build_tree(candidates: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(candidates["tree"].iloc[0])
        rng = np.random.default_rng([abs(seed), tree_id])
        sample = (
            candidates.sort_values(["lot", "account_id"])
            .head(sample_size)[columns]
            .to_numpy(dtype=float)
        )
        split_feature = np.zeros(split_count, dtype=np.int32)
        split_value = np.full(split_count, np.inf)
        path_length = np.zeros(split_count + 1)
        stack = [(0, 0, sample)]
        while stack:
            node, depth, rows = stack.pop()
            low, high = rows.min(axis=0), rows.max(axis=0)
            splittable_features = np.flatnonzero(low < high)
            if depth == max_depth or splittable_features.size == 0:
                leftmost_leaf = ((node + 1) << (max_depth - depth)) - 1
                path_length[leftmost_leaf - split_count] = (
                    depth + expected_path_lengths[len(rows)]
                )
                continue
            feature = splittable_features[rng.integers(splittable_features.size)]
            threshold = min(
                rng.uniform(low[feature], high[feature]),
                np.nextafter(high[feature], -np.inf),
            )
            split_feature[node], split_value[node] = feature, threshold
            right_mask = rows[:, feature] > threshold
            stack += [
                (2 * node + 1, depth + 1, rows[~right_mask]),
                (2 * node + 2, depth + 1, rows[right_mask]),
            ]
        return pd.DataFrame([(tree_id, split_feature, split_value, path_length)])

    trees = sorted(
        sample_tree_candidates(features, account_count, tree_count, sample_size, seed)
        .groupBy("tree")
        .applyInPandas(
            build_tree,
            "tree int, split_feature array<int>, split_value array<double>, path_length array<double>",
        )
        .collect()
    )
    return IsolationForest(
        features=tuple(columns),
        account_count=account_count,
        sample_size=sample_size,
        split_feature=np.array([tree.split_feature for tree in trees]),
        split_value=np.array([tree.split_value for tree in trees]),
        path_length=np.array([tree.path_length for tree in trees]),
    )


def score(features: DataFrame, forest: IsolationForest) -> DataFrame:
    """Compute each account's ``anomaly_score`` in (0, 1]; higher is more anomalous."""
    expected_length = expected_path_length(forest.sample_size)
    if expected_length == 0:
        # A single account has nothing to be compared with, so it gets a neutral score.
        return features.select("account_id", lit(0.5).alias("anomaly_score"))

    max_depth = _max_tree_depth(forest.sample_size)
    broadcast_trees = features.sparkSession.sparkContext.broadcast(
        list(zip(forest.split_feature, forest.split_value, forest.path_length))
    )

    @pandas_udf("double")
    def mean_path_length(batch: pd.DataFrame) -> pd.Series:
        values = batch.to_numpy(dtype=float).ravel()
        row_offsets = np.arange(0, values.size, batch.shape[1])
        path_sum = np.zeros(len(batch))
        for split_feature, split_value, path_length in broadcast_trees.value:
            node = np.zeros(len(batch), dtype=np.intp)
            for _ in range(max_depth):
                node = (
                    2 * node
                    + 1
                    + (values[row_offsets + split_feature[node]] > split_value[node])
                )
            path_sum += path_length[node - split_value.size]
        return pd.Series(path_sum / len(broadcast_trees.value))

    anomaly_score = F.pow(
        2.0, -mean_path_length(struct(*forest.features)) / expected_length
    )
    return features.select("account_id", anomaly_score.alias("anomaly_score"))


def flag_anomalies(
    features: DataFrame,
    seed: int = DEFAULT_SEED,
    contamination: Decimal = CONTAMINATION,
) -> DataFrame:
    """Score accounts on all columns except ``account_id`` and flag the top ``contamination`` fraction."""
    features = checkpoint_eagerly(features)
    forest = fit(
        features, [name for name in features.columns if name != "account_id"], seed
    )
    scores = checkpoint_eagerly(score(features, forest))
    # A score exceeds the interpolated percentile if and only if it exceeds the nearest score at or below it.
    threshold_rank = math.floor((forest.account_count - 1) * (1 - contamination)) + 1
    ranked = with_row_number(scores, "rank", ["anomaly_score", "account_id"])
    threshold = next(
        (
            row.anomaly_score
            for row in ranked.where(col("rank") == threshold_rank).collect()
        ),
        None,
    )
    return scores.withColumn("anomaly_flag", col("anomaly_score") > lit(threshold))
