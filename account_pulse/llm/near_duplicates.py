"""Near-duplicate detection: generate candidates with an LSH forest, then verify them on full shingle sets.

1. Documents with identical shingle sets are deduplicated, with the smallest id as the representative.
2. The forest's candidate edges connect the representatives into candidate clusters, called *families*.
3. Each family is resolved exactly, so two members can match even if they were never neighbours in a
   tree. A family larger than ``block_shingles`` is split into blocks, with at most two blocks per
   task. Blocks are first compared along a binary tree, which connects a highly similar family of any size
   in linear time. Only the members left outside its largest component are compared with every block.
4. If many are left, the shingles each one shares with any other component are counted first. The counts
   give an upper bound on similarity, so filled-in forms just below the threshold, or several huge components
   that resemble each other, are also ruled out in linear time.
5. In a crowded node, such as one caused by a boilerplate passage, a matching pair may sort far apart. Whole
   crowded nodes therefore also form families, which are resolved the same way. They run second because the
   components found by then share little besides the passage, so the bound prunes most documents containing it.

Pairs are never materialized: tasks return only enough edges to connect their matches. Documents that neither
match nor can be pruned, such as a huge family of texts assembled from a common pool of passages, take
quadratic time, spread evenly across tasks. This is the cost of not missing any match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from account_pulse.llm.components import (
    EDGE_SCHEMA,
    to_star_edges,
    connected_components,
    with_components,
)
from account_pulse.llm.lsh_forest import (
    LshForestConfig,
    find_candidate_edges,
    compute_sketch,
)
from account_pulse.llm.scratch import Materializer, scratch_tables
from account_pulse.llm.shingles import (
    SHINGLE_DTYPE,
    can_reach_threshold,
    generate_hash_multipliers,
    has_low_overlap,
    compute_shingle_set,
    compute_minhash,
    find_spanning_edges,
)
from account_pulse.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    map_groups,
    map_partitions,
    split_batches,
)
from account_pulse.operators.joins import join_facts
from account_pulse.sources.workspace import checkpoint_eagerly

# Comparing a family with up to this many of its blocks is cheaper than counting its shingles.
_SMALL_BLOCK_COUNT = 4


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Documents match if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 75
    forest: LshForestConfig = LshForestConfig()
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be above 0 and at most 100 percent"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    A text with fewer than ``width`` words is one shingle. Null, empty or blank texts have no shingles. They
    match nothing, as do rows with a null id; both are kept. Long texts are not truncated. Rows with a duplicate
    id each get a result, with the component reached by any of their texts. Empty input gives empty
    output. Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.
    """
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", col("text").cast("binary")
    )
    with scratch_tables(docs.sparkSession, "near-duplicates") as materialize:
        signatures = materialize(_compute_signatures(texts, rule))
        eligible_docs = signatures.where(col("digest").isNotNull())
        duplicate_digests = materialize(
            eligible_docs.groupBy("digest")
            .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
            .where(col("original") < col("last"))
            .drop("last")
        )
        df = join_facts(
            signatures, duplicate_digests, "left", "doc_id", keys=["digest"]
        )
        df = df.withColumn("original", coalesce("original", "doc_id"))
        representatives = df.where(
            col("digest").isNotNull() & (col("doc_id") == col("original"))
        )

        leaves = representatives.select("doc_id", "signature", "sketch")
        candidates = materialize(
            find_candidate_edges(leaves, rule.forest, rule.percent)
        )
        components = families = candidates.select("a", "b").limit(0)
        for edges in (candidates.where(~col("crowded")), candidates.where("crowded")):
            resolved, families = families, connected_components(edges, materialize)
            members = _find_unresolved_members(
                families, resolved, eligible_docs, materialize
            )
            if not members.isEmpty():
                sets = materialize(
                    _build_shingle_sets(
                        texts,
                        materialize(
                            _with_known_components(members, components, "family")
                        ),
                        rule,
                    )
                )
                components = _resolve_components(sets, components, rule, materialize)
        return checkpoint_eagerly(
            with_components(
                df.select("doc_id", "n_shingles", "original"), components, "doc_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If that id is duplicated, one of its rows is chosen deterministically. Rows with a null id are all kept.
    """
    groups = find_near_duplicate_groups(docs, rule, id_col, text_col).where(
        col("doc_id").isNotNull()
    )
    id_summary = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = checkpoint_eagerly(
        id_summary.where(~col("kept") | (col("rows") > 1))
    )
    keyed_df = docs.select(
        col(id_col).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    deduplicated_df = join_facts(
        keyed_df, affected_ids.select("doc_id"), "anti", "doc_id", keys=["doc_id"]
    )
    duplicate_ids = affected_ids.where("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicates_df = join_facts(
            keyed_df, duplicate_ids, "semi", "doc_id", keys=["doc_id"]
        )
        selected_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        deduplicated_df = deduplicated_df.unionByName(
            duplicates_df.groupBy("doc_id").agg(selected_row)
        )
    return deduplicated_df.select("row.*")


def _compute_signatures(texts: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    def hash_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        multipliers = generate_hash_multipliers(rule.forest.values, rule.forest.seed)
        for doc_id, text in rows:
            shingles = compute_shingle_set(text, rule.width)
            if doc_id is None or not len(shingles):
                yield doc_id, len(shingles), None, None, None
            else:
                signature = compute_minhash(shingles, multipliers)
                yield doc_id, len(shingles), xxh3_128_digest(
                    shingles
                ), signature.tobytes(), compute_sketch(signature)

    return map_partitions(
        texts,
        hash_rows,
        "doc_id long, n_shingles long, digest binary, signature binary, sketch binary",
    )


def _find_unresolved_members(
    families: DataFrame, resolved: DataFrame, docs: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return ``doc_id`` and ``family`` for documents whose family is not contained in a single ``resolved`` family."""
    members = families.toDF("doc_id", "family").union(
        families.select("b", "b").distinct()
    )
    members = members.join(docs.select("doc_id").hint("merge"), "doc_id", "semi")
    members = materialize(_with_known_components(members, resolved, "family"))
    unresolved = (
        members.groupBy("family")
        .agg((F.min("known") < F.max("known")).alias("divided"))
        .where("divided")
    )
    return materialize(
        join_facts(
            members,
            materialize(unresolved.select("family")),
            "semi",
            "doc_id",
            keys=["family"],
        )
    )


def _with_known_components(
    df: DataFrame, components: DataFrame, spread_col: str
) -> DataFrame:
    df = join_facts(
        df.drop("known"),
        components.toDF("doc_id", "known"),
        "left",
        spread_col,
        keys=["doc_id"],
    )
    return df.withColumn("known", coalesce("known", "doc_id"))


def _build_shingle_sets(
    texts: DataFrame, members: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Recompute full shingle sets for family members only, since the sets are larger than the texts."""

    def shingle_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, family, component_id in rows:
            if len(shingles := compute_shingle_set(text, rule.width)):
                yield doc_id, family, component_id, len(shingles), shingles.tobytes()

    member_df = join_facts(texts, members, "inner", "text", keys=["doc_id"]).select(
        "doc_id", "text", "family", "known"
    )
    return map_partitions(
        member_df,
        shingle_rows,
        "doc_id long, family long, known long, size long, shingles binary",
    )


def _resolve_components(
    sets: DataFrame,
    components: DataFrame,
    rule: NearDuplicateConfig,
    materialize: Materializer,
) -> DataFrame:
    """Merge the existing ``components`` with the exact connected components within each family."""
    num_blocks = ceil(F.sum("size") / rule.block_shingles)
    large_families = materialize(
        sets.groupBy("family").agg(num_blocks.alias("blocks")).where("blocks > 1")
    )
    sets = join_facts(sets, large_families, "left", "doc_id", keys=["family"]).fillna(
        1, "blocks"
    )
    block = _hash_block_id("blocks")

    # Tile n holds block n and its parent. Block 0 has no parent and needs its own tile only if it is the sole block.
    tiles = F.filter(
        array(block, 2 * block + 1, 2 * block + 2),
        lambda n: (n > 0) & (n < col("blocks")),
    )
    tiles = when(col("blocks") > 1, tiles).otherwise(array(block))
    components = connected_components(
        _compare(sets, tiles, rule).union(components), materialize
    )
    if large_families.where("blocks > 2").isEmpty():
        return components

    unresolved = _with_known_components(
        sets.where("blocks > 2"), components, "size"
    ).withColumn("loose", lit(False))
    cores = materialize(_find_core_groups(unresolved, rule))
    fragmented = cores.where(col("stray_blocks") > _SMALL_BLOCK_COUNT).select("family")
    if not fragmented.isEmpty():
        to_prune, rest = (
            join_facts(unresolved, fragmented, how, "doc_id", keys=["family"])
            for how in ("semi", "anti")
        )
        unresolved = rest.unionByName(
            _filter_by_similarity_bound(to_prune, rule, materialize)
        )
        cores = materialize(_find_core_groups(unresolved, rule))
    if cores.isEmpty():
        return components

    # Non-core blocks are numbered first. A tile is any pair of blocks with at least one non-core block.
    in_core = coalesce(col("known") == col("core"), "loose")
    num_non_core = col("stray_blocks")
    block = when(in_core, num_non_core + _hash_block_id("core_blocks")).otherwise(
        _hash_block_id("stray_blocks")
    )
    paired_blocks = sequence(
        lit(0),
        when(in_core, num_non_core).otherwise(num_non_core + col("core_blocks")) - 1,
    )
    tiles = transform(
        array_remove(paired_blocks, block),
        lambda n: greatest(block, n) * num_non_core + least(block, n),
    )
    new_edges = _compare(
        join_facts(unresolved, cores, "inner", "doc_id", keys=["family"]), tiles, rule
    )
    return connected_components(new_edges.union(components), materialize)


def _find_core_groups(sets: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Find each family's largest fully resolved subset: a ``known`` component, or null for all its ``loose`` sets."""
    parts = when(col("loose"), array("known", lit(None))).otherwise(array("known"))
    total_size = F.sum(when(col("part").isNotNull(), col("size")))
    return (
        sets.select("family", "size", explode(parts).alias("part"))
        .groupBy("family", "part")
        .agg(F.sum("size").alias("size"))
        .groupBy("family")
        .agg(
            max_by("part", struct("size", "part")).alias("core"),
            ceil((total_size - F.max("size")) / rule.block_shingles).alias(
                "stray_blocks"
            ),
            ceil(F.max("size") / rule.block_shingles).alias("core_blocks"),
        )
        .where("stray_blocks > 0")
    )


def _filter_by_similarity_bound(
    sets: DataFrame, rule: NearDuplicateConfig, materialize: Materializer
) -> DataFrame:
    """Keep sets that could match another ``known`` component in their family, flagging low overlap as ``loose``."""

    def explode_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            row_indices = np.repeat(np.arange(len(batch)), batch["size"].to_numpy())
            shingles = pa.array(
                np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.int64)
            )
            yield batch.select(["family", "doc_id", "known"]).take(
                row_indices
            ).append_column("shingle", shingles)

    packed_df = sets.select("family", "doc_id", "known", "size", "shingles")
    keys = ["family", "shingle"]
    exploded_df = map_batches(
        packed_df,
        explode_shingles,
        "family long, doc_id long, known long, shingle long",
    )
    is_shared = (F.min("known") < F.max("known")).alias("in_several")
    shared_df = materialize(
        exploded_df.groupBy(*keys).agg(is_shared).where("in_several").select(*keys)
    )
    counts = materialize(
        join_facts(exploded_df, shared_df, "semi", "doc_id", keys=keys)
        .groupBy("doc_id")
        .count()
    )

    # Counts are summed across rows with a duplicate id, which only loosens their bounds.
    bound_args = least("count", "size"), col("size"), rule.percent
    joined = join_facts(sets, counts, "inner", "size", keys=["doc_id"])
    return (
        joined.where(can_reach_threshold(*bound_args))
        .withColumn("loose", has_low_overlap(*bound_args))
        .drop("count")
    )


def _hash_block_id(count: str) -> Column:
    return pmod(xxhash64("doc_id"), count)


def _compare(sets: DataFrame, tiles: Column, rule: NearDuplicateConfig) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        # Sort so that a retried task produces the same edges regardless of input row order.
        tile = tile.sort_by("doc_id")
        shingles = [
            np.frombuffer(value.as_buffer(), SHINGLE_DTYPE)
            for value in tile["shingles"]
        ]
        sources, targets = find_spanning_edges(
            shingles, tile["known"].to_numpy(), rule.percent
        )
        ids = tile["doc_id"].to_numpy()
        return pa.Table.from_batches([to_star_edges(ids[sources], ids[targets])])

    tiled_df = sets.select(
        "family", explode(tiles).alias("tile"), "doc_id", "known", "shingles"
    )
    return map_groups(tiled_df, ["family", "tile"], find_tile_edges, EDGE_SCHEMA)
