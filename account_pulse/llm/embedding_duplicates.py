"""Group near-duplicate embeddings using approximate nearest neighbour search on a robust-pruned graph.

1. Identical vectors are deduplicated into one point with a copy count.
2. Each point is assigned to its nearest few clusters. Each cluster is a shard with its own graph.
3. The per-shard adjacency lists of each point are merged into a single flat graph.
4. Each shard runs a greedy range search for its points on its subgraph and verifies the candidates
   in double precision. A pair is counted only in the first shard that contains both points.
5. Recall is estimated by brute-force search on a sample. If it is below target for low-, medium- or
   high-degree points, the search is retried with twice the overlap and beam width.

A cluster that is too large for one task is split into blocks, each with its own graph. Its points
query every block, one query block per task, so results are never truncated. Pairs are not shuffled:
each task returns only counts and a spanning forest. Near-identical points that exceed the shard size
form a *dense cluster* (the ``crowd`` column), whose internal edges are guaranteed and are counted
directly. These points query the graphs but are not indexed in them, so their cost is linear.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    when,
    xxhash64,
)

from account_pulse.llm.components import (
    connected_components,
    label_components,
    with_components,
)
from account_pulse.llm.scratch import Materializer, scratch_tables
from account_pulse.llm.tasks import (
    Batches,
    as_matrix,
    map_batches,
    map_groups,
    splitmix64,
    split_batches,
)
from account_pulse.llm.vector_cells import (
    ProductQuantizer,
    DenseClusters,
    count_required_codebooks,
)
from account_pulse.llm.vector_graph import (
    GraphConfig,
    build_graph,
    build_padded_lists,
    range_search,
    compute_similarities,
)
from account_pulse.operators.joins import join_facts
from account_pulse.operators.partitioning import get_shuffle_partitions
from account_pulse.sources.workspace import checkpoint_eagerly

# The search runs in single precision, so its threshold is lowered by this tolerance.
_SIMILARITY_TOLERANCE = 1e-4
# Minimum number of sampled points needed to estimate a dense cluster's centroid.
_MIN_DENSE_CLUSTER_SAMPLES = 16
_SIMILARITIES_PER_BATCH = 2**20

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EmbeddingSearchConfig:
    """Search settings. Two vectors are linked if their cosine similarity is at least ``threshold``.

    Each point is assigned to ``overlap`` shards of about ``shard_size`` points; the overlap doubles for each
    additional codebook the quantizer needs. The quantizer and dense clusters are fitted on ``fit_sample``
    points. Recall is estimated on an ``audit_share`` fraction of the points, or on about ``audit_sample``
    points if that is more. These are processed in blocks of ``max(fit_sample, audit_sample)``, which bounds
    how much is collected or broadcast at once. The estimate costs that fraction of an all-pairs comparison.
    The search is retried with wider settings up to ``widenings`` times to reach ``least_recall``.
    """

    threshold: float = 0.9
    overlap: int = 4
    shard_size: int = 2048
    graph: GraphConfig = GraphConfig()
    fit_sample: int = 20_000
    audit_sample: int = 2_000
    least_recall: float = 0.95
    widenings: int = 2
    audit_share: float = 0.01


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    search: EmbeddingSearchConfig = EmbeddingSearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``recall`` for each input row.

    ``component_id`` is the smallest id in the connected component. ``n_links`` is the number of other
    vectors linked directly, and every link meets the threshold. ``recall`` is the estimated fraction of
    true links found, for the worst-performing degree bucket. It is the same in all rows, and 1 if the
    sample has no links.

    Null, empty and zero vectors, vectors with null or non-finite values, and rows with a null id have no
    links. Vectors of different dimensions are never linked. Rows with the same id are deduplicated to one
    deterministically chosen vector and all receive its result. Empty input returns an empty DataFrame.
    """
    dtype = (
        "<f4" if embeddings.select(vector_col).dtypes[0][1] == "array<float>" else "<f8"
    )
    ids = col(id_col).cast("long")
    values = col(vector_col).cast("array<double>")
    input_df = embeddings.select(ids.alias("vec_id"), values.alias("vector"))
    with scratch_tables(embeddings.sparkSession, "embedding-duplicates") as materialize:
        vectors = materialize(
            _pack_valid_vectors(input_df, dtype)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        points = materialize(
            vectors.groupBy("vector").agg(
                F.min("vec_id").alias("id"), count("*").alias("copies")
            )
        )
        edges, recall = _find_edges_with_recall(points, dtype, search, materialize)
        components = connected_components(edges, materialize)

        duplicated_points = points.where("copies > 1").select(
            sha2("vector", 256).alias("digest"), "id", "copies"
        )
        digests = vectors.select("vec_id", sha2("vector", 256).alias("digest"))
        canonical_ids = materialize(
            join_facts(
                digests, duplicated_points, "inner", "vec_id", keys=["digest"]
            ).drop("digest")
        )
        members = (
            input_df.select("vec_id")
            .join(canonical_ids, "vec_id", "left")
            .withColumn("a", coalesce("id", "vec_id"))
        )
        members = join_facts(members, _count_edges(edges), "left", "vec_id", keys=["a"])
        n_links = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
        members = members.select(
            "vec_id", n_links.alias("n_links"), col("a").alias("original")
        )
        return checkpoint_eagerly(
            with_components(members, components, "vec_id").withColumn(
                "recall", lit(recall)
            )
        )


def _pack_valid_vectors(df: DataFrame, dtype: str) -> DataFrame:
    def pack(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            # Null elements are converted to NaN.
            values = (
                batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(dtype)
            )
            vectors = np.split(
                values, np.cumsum(batch["vector"].value_lengths().to_numpy())[:-1]
            )
            packed = [
                vector.tobytes() if vector.any() and np.isfinite(vector).all() else None
                for vector in vectors
            ]
            yield pa.record_batch(
                [batch["vec_id"], pa.array(packed, pa.binary())], ["vec_id", "vector"]
            ).drop_null()

    return map_batches(df.dropna(), pack, "vec_id long, vector binary")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1],
    )
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _group_by_dimension(
    batch: pa.RecordBatch | pa.Table, dtype: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows for each vector dimension, along with their L2-normalized vectors."""
    lengths = pc.binary_length(batch["vector"])
    for length in pc.unique(lengths):
        group = batch.filter(pc.equal(lengths, length))
        yield group, _l2_normalize(as_matrix(group["vector"], dtype))


def _count_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.sum("links").alias("links"))


def _find_edges_with_recall(
    points: DataFrame,
    dtype: str,
    search: EmbeddingSearchConfig,
    materialize: Materializer,
) -> tuple[DataFrame, float]:
    n_points = points.count()
    sample_size = max(search.fit_sample, search.audit_sample)
    if not n_points:
        return (
            points.select(*(col("id").alias(name) for name in ("a", "b", "links"))),
            1.0,
        )
    hash_bucket = pmod(xxhash64("id"), lit(n_points))
    sample = (
        points.where(hash_bucket < 2 * sample_size + 100)
        .orderBy(xxhash64("id"))
        .limit(sample_size)
        .toArrow()
    )
    samples = [
        vectors
        for _, vectors in _group_by_dimension(sample[: search.fit_sample], dtype)
    ]
    samples_per_shard = search.shard_size * sum(map(len, samples)) / n_points
    dense_clusters = DenseClusters.fit(
        samples, search.threshold, max(samples_per_shard, _MIN_DENSE_CLUSTER_SAMPLES)
    )
    training_vectors = dense_clusters.thinned(samples)
    # Each additional codebook makes it more likely that a pair is split across cells.
    n_codebooks = count_required_codebooks(
        math.ceil(len(training_vectors) * search.overlap / samples_per_shard)
    )
    search = replace(search, overlap=search.overlap * 2 ** (n_codebooks - 1))
    quantizer = ProductQuantizer.fit(
        training_vectors,
        math.ceil(len(training_vectors) * search.overlap / samples_per_shard),
    )

    n_queries = min(
        n_points, max(search.audit_sample, math.ceil(n_points * search.audit_share))
    )
    blocks = (
        points.where(
            hash_bucket.between(start, min(start + sample_size, n_queries) - 1)
        )
        for start in range(0, n_queries, sample_size)
    )
    ground_truth = reduce(
        DataFrame.union,
        (
            _compute_ground_truth_edges(
                points, block, dtype, search.threshold, materialize
            )
            for block in blocks
        ),
    )

    for _ in range(search.widenings + 1):
        edges = materialize(
            _search_edges(points, quantizer, dense_clusters, dtype, search, materialize)
        )
        recall = _estimate_recall(ground_truth, edges, search)
        if recall >= search.least_recall:
            break
        search = replace(
            search,
            overlap=2 * search.overlap,
            graph=replace(search.graph, beam=2 * search.graph.beam),
        )
    else:
        _log.warning(
            "audited recall is %.3f, short of %.3f; allow more widenings",
            recall,
            search.least_recall,
        )
    return edges, recall


def _search_edges(
    points: DataFrame,
    quantizer: ProductQuantizer,
    dense_clusters: DenseClusters,
    dtype: str,
    search: EmbeddingSearchConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return one row per linked point ``a`` and shard or dense cluster.

    ``b`` is the root of the point's local connected component and ``links`` is its local edge count.
    """
    broadcast_models = points.sparkSession.sparkContext.broadcast(
        (quantizer, dense_clusters)
    )

    def assign_clusters(batches: Batches) -> Batches:
        quantizer, dense_clusters = broadcast_models.value
        for batch in split_batches(batches):
            for group, vectors in _group_by_dimension(batch, dtype):
                group = group.append_column(
                    "cells",
                    pa.array(quantizer.nearest(vectors, search.overlap).tolist()),
                )
                yield group.append_column(
                    "crowd", pa.array(dense_clusters.holding(vectors))
                )

    def build_adjacency_lists(shard: pa.Table) -> pa.Table:
        shard = _shuffle_deterministically(shard)
        graph = build_graph(
            _l2_normalize(as_matrix(shard["vector"], dtype)).astype(np.float32),
            search.graph,
        )
        offsets = np.append(0, np.cumsum((graph >= 0).sum(axis=1)))
        neighbours = pa.ListArray.from_arrays(
            offsets, shard["id"].to_numpy()[graph[graph >= 0]]
        )
        return pa.table({"id": shard["id"], "neighbours": neighbours})

    assigned = materialize(
        map_batches(
            points,
            assign_clusters,
            "vector binary, id long, copies long, cells array<long>, crowd long",
        )
    )
    is_dense = col("crowd") >= 0
    cell_sizes = assigned.select(explode("cells").alias("cell"), "crowd").groupBy(
        "cell"
    )
    n_blocks, n_dense_blocks = (
        ceil(count_if(condition) / (2 * search.shard_size))
        for condition in (~is_dense, is_dense)
    )
    cell_sizes = cell_sizes.agg(
        greatest(n_blocks, lit(1)).alias("blocks"), n_dense_blocks.alias("crowd_blocks")
    )
    multi_block_cells = materialize(cell_sizes.where("blocks + crowd_blocks > 1"))

    def assign_blocks(df: DataFrame) -> DataFrame:
        df = join_facts(
            df.withColumn("cell", explode("cells")),
            multi_block_cells,
            "left",
            "id",
            keys=["cell"],
        )
        # Dense cluster blocks are numbered last, so they are never the indexed (``host``) block.
        id_hash = xxhash64("id")
        block_id = when(
            is_dense, col("blocks") + pmod(id_hash, "crowd_blocks")
        ).otherwise(pmod(id_hash, "blocks"))
        return df.fillna({"blocks": 1, "crowd_blocks": 0}).withColumn("home", block_id)

    def apply_per_group(
        df: DataFrame,
        keys: list[str],
        func: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        # Repartition explicitly: Spark would size partitions by bytes and put hundreds of graphs in one task.
        return map_groups(
            df.repartition(get_shuffle_partitions(df), *keys), keys, func, schema
        )

    members = assign_blocks(assigned.where(~is_dense)).select(
        "cell", "home", "id", "vector"
    )
    adjacency_lists = apply_per_group(
        members,
        ["cell", "home"],
        build_adjacency_lists,
        "id long, neighbours array<long>",
    )
    merged_graph = adjacency_lists.groupBy("id").agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours")
    )
    n_paired_blocks = col("blocks") + when(is_dense, 0).otherwise(col("crowd_blocks"))
    search_input = (
        assign_blocks(assigned.join(merged_graph.hint("merge"), "id", "left"))
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"host": least("home", "other"), "guest": greatest("home", "other")}
        )
        .drop("crowd", "blocks", "crowd_blocks", "other")
    )
    search_shard = partial(_search_shard, dtype=dtype, search=search)
    edges = apply_per_group(
        search_input,
        ["cell", "host", "guest"],
        search_shard,
        "a long, b long, links long",
    )
    return (
        edges.union(_build_dense_cluster_edges(assigned.where(is_dense)))
        if dense_clusters.centres
        else edges
    )


def _build_dense_cluster_edges(members: DataFrame) -> DataFrame:
    """Build edges for dense clusters, counting each member as linked to all the others.

    The totals are safe to broadcast because there are fewer dense clusters than sampled points.
    """
    totals = members.groupBy("crowd").agg(
        F.min("id").alias("b"), F.sum("copies").alias("all")
    )
    edge_count = (col("all") - col("copies")).alias("links")
    return members.join(broadcast(totals), "crowd").select(
        col("id").alias("a"), "b", edge_count
    )


def _shuffle_deterministically(shard: pa.Table) -> pa.Table:
    """Sort rows by hashed id, giving a pseudorandom order that is independent of the input order."""
    return shard.take(
        np.argsort(splitmix64(shard["id"].to_numpy().view(np.uint64)))
    ).combine_chunks()


def _search_shard(
    shard: pa.Table, dtype: str, search: EmbeddingSearchConfig
) -> pa.Table:
    """Query the ``host`` block's graph with the points of the ``guest`` block, which may be the same block."""
    shard = _shuffle_deterministically(shard)
    is_indexed = pc.equal(shard["home"], shard["host"])
    shard = pa.concat_tables(
        [shard.filter(is_indexed), shard.filter(pc.invert(is_indexed))]
    )
    n_indexed = pc.sum(is_indexed).as_py()
    ids = shard["id"].to_numpy()
    copies = shard["copies"].to_numpy()
    vectors_f64 = _l2_normalize(as_matrix(shard["vector"], dtype))
    cells = pc.list_flatten(shard["cells"]).to_numpy().reshape(len(ids), -1)
    earlier_cells = np.where(cells < shard["cell"][0].as_py(), cells, -1)

    adjacency_lists = shard["neighbours"].combine_chunks()
    targets = (
        pc.index_in(adjacency_lists.flatten(), pa.array(ids[:n_indexed]))
        .fill_null(-1)
        .to_numpy()
    )
    edges = np.unique(
        pc.list_parent_indices(adjacency_lists).to_numpy()[targets >= 0] * len(ids)
        + targets[targets >= 0]
    )
    graph = build_padded_lists(*np.divmod(edges, len(ids)), len(ids))
    vectors = vectors_f64.astype(np.float32)

    candidates = np.zeros((len(ids), n_indexed), bool)
    query_indices = np.flatnonzero(pc.equal(shard["home"], shard["guest"]))
    if n_indexed:
        query_args = (
            vectors[query_indices],
            graph[query_indices],
            search.threshold - _SIMILARITY_TOLERANCE,
        )
        for chunk, in_range in range_search(
            vectors[:n_indexed], graph[:n_indexed], *query_args, search.graph
        ):
            candidates[query_indices[chunk]] = in_range
    candidates[:n_indexed] = np.tril(
        candidates[:n_indexed] | candidates[:n_indexed].T, -1
    )

    edge_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start in range(0, len(ids), 64):
        a, b = np.nonzero(candidates[start : start + 64])
        a += start
        shares_earlier_cell = (
            cells[a][:, :, None] == earlier_cells[b][:, None, :]
        ).any(axis=(1, 2))
        a = a[~shares_earlier_cell]
        b = b[~shares_earlier_cell]
        confirmed = (
            compute_similarities(vectors_f64, a, vectors_f64, b) >= search.threshold
        )
        a, b = a[confirmed], b[confirmed]
        np.add.at(edge_counts, np.append(a, b), copies[np.append(b, a)])
        roots = label_components(len(ids), roots[a], roots[b])[roots]
    return pa.table(
        {
            "a": ids[edge_counts > 0],
            "b": ids[roots][edge_counts > 0],
            "links": edge_counts[edge_counts > 0],
        }
    )


def _compute_ground_truth_edges(
    points: DataFrame,
    block: DataFrame,
    dtype: str,
    threshold: float,
    materialize: Materializer,
) -> DataFrame:
    """Compute exact edge counts for each linked point ``a`` in a block by brute-force search.

    ``partners`` is the number of distinct neighbours, and ``due`` is the edge count including their copies.
    """
    queries_by_dim = {
        vectors.shape[1]: (group["id"].to_numpy(), vectors)
        for group, vectors in _group_by_dimension(block.toArrow(), dtype)
    }
    queries = points.sparkSession.sparkContext.broadcast(queries_by_dim)

    def count_neighbours(batches: Batches) -> Batches:
        totals = {
            dim: np.zeros((2, len(ids)), np.int64)
            for dim, (ids, _) in queries.value.items()
        }
        for batch in split_batches(batches):
            for group, vectors in _group_by_dimension(batch, dtype):
                if vectors.shape[1] not in queries.value:
                    continue
                (ids, query_vectors), (neighbour_counts, edge_counts) = (
                    queries.value[vectors.shape[1]],
                    totals[vectors.shape[1]],
                )
                candidate_ids = group["id"].to_numpy()
                copies = group["copies"].to_numpy()
                chunk_size = max(1, _SIMILARITIES_PER_BATCH // len(ids))
                for start in range(0, len(vectors), chunk_size):
                    chunk = slice(start, start + chunk_size)
                    is_similar = query_vectors @ vectors[chunk].T >= threshold
                    rows = np.flatnonzero(is_similar.any(axis=1))
                    is_neighbour = is_similar[rows] & (
                        ids[rows, None] != candidate_ids[chunk]
                    )
                    neighbour_counts[rows] += is_neighbour.sum(axis=1)
                    edge_counts[rows] += is_neighbour @ copies[chunk]
        for dim, (neighbour_counts, edge_counts) in totals.items():
            columns = queries.value[dim][0], neighbour_counts, edge_counts
            yield pa.record_batch(
                [column[edge_counts > 0] for column in columns],
                ["a", "partners", "due"],
            )

    counts = map_batches(points, count_neighbours, "a long, partners long, due long")
    counts = materialize(
        counts.groupBy("a").agg(
            F.sum("partners").alias("partners"), F.sum("due").alias("due")
        )
    )
    queries.unpersist()
    return counts


def _estimate_recall(
    ground_truth: DataFrame, edges: DataFrame, search: EmbeddingSearchConfig
) -> float:
    """Return the minimum recall, averaged per edge or per query, across low-, medium- and high-degree points.

    The bucket boundaries are the graph degree and the shard size. Large groups are easy to find and
    dense cluster edges are guaranteed, so a single overall mean would hide missed pairs.
    """
    degree_buckets = (
        col("partners") > search.graph.degree,
        col("partners") > search.shard_size,
    )
    true_positives = least(coalesce("links", lit(0)), "due")
    recall = least(
        F.sum(true_positives) / F.sum("due"), avg(true_positives / col("due"))
    ).alias("recall")
    recalls = (
        ground_truth.join(_count_edges(edges), "a", "left")
        .groupBy(*degree_buckets)
        .agg(recall)
    )
    return recalls.agg(least(F.min("recall"), lit(1.0))).first()[0]
