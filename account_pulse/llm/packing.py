"""Best-fit decreasing bin packing of documents into training sequences, without splitting any that fit in one.

Chunks of equal length are interchangeable, so the packing depends only on the count per length.
Spark computes the counts, ranks all chunks from longest to shortest and places each by its rank. In between,
best fit runs over the counts, operating on ranges of identical bins, with a segment tree that finds the
best-fitting open bin in logarithmic time. The result is identical to a single pass over the whole corpus,
but the work on the driver is bounded by the sequence length alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from account_pulse.llm.bpe import BytePairTokenizer
from account_pulse.llm.tasks import select_id_and_text, map_partitions
from account_pulse.llm.vocabulary import TOKEN_ID_DTYPE
from account_pulse.operators.ranking import with_row_number
from account_pulse.sources.workspace import checkpoint_eagerly

DEFAULT_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1


class Placement(NamedTuple):
    """Assignment of chunks from ``first_rank`` on to bins from ``first_bin`` on, ``per_bin`` each, at ``offset``."""

    first_rank: int
    length: int
    first_bin: int
    per_bin: int
    offset: int


class OpenBins:
    """Ranges of bin ids keyed by free space, with a segment tree of the maximum free space in each interval."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._bins[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of the fullest bins that can still fit ``length``, returning their free space and the range."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        bins = self._bins[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[Placement]:
    """Compute placements from the chunk count per length. Ranks are zero-based, longest chunk first.

    Each length adds at most two bin ranges and a bin holds fewer than ``sqrt(2 * capacity)`` distinct
    lengths, so the number of placements does not grow with the counts.
    """
    open_bins = OpenBins(capacity)
    placements = []
    num_bins = 0
    rank = 0
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            if best_fit := open_bins.take_tightest(length):
                free_space, bins = best_fit
            else:
                free_space = capacity
                bins = range(num_bins, num_bins - remaining // -(capacity // length))
                num_bins = bins.stop
            # Adding a chunk makes a bin an even better fit, so keep filling it until no more chunks fit.
            per_bin = min(free_space // length, remaining)
            bins_used = min(len(bins), remaining // per_bin)
            placements.append(
                Placement(rank, length, bins.start, per_bin, capacity - free_space)
            )
            open_bins.add(free_space, bins[bins_used:])
            open_bins.add(free_space - per_bin * length, bins[:bins_used])
            rank += bins_used * per_bin
            remaining -= bins_used * per_bin
    return placements


def chunk_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize, append ``eos_id`` and return chunks as ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` tokens are split, into full chunks and a remainder. A null or empty
    text yields one chunk of just ``eos_id``. Duplicate rows and rows with a null id are treated like any other.
    """
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()

    def chunk_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, ids in tokenizer.encode_rows(rows):
            ids += eos_bytes
            for chunk_index, start in enumerate(
                range(0, len(ids) // TOKEN_ID_DTYPE.itemsize, capacity)
            ):
                chunk = ids[
                    start
                    * TOKEN_ID_DTYPE.itemsize : (start + capacity)
                    * TOKEN_ID_DTYPE.itemsize
                ]
                yield doc_id, chunk_index, start, len(
                    chunk
                ) // TOKEN_ID_DTYPE.itemsize, chunk

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(
        select_id_and_text(docs, id_col, text_col), chunk_rows, schema
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are ordered by
    ``doc_id`` and ``piece``, and duplicate rows each get their own position. Other columns are
    preserved. Empty input gives empty output. A chunk whose length is null or outside 1 to
    ``capacity`` cannot be placed and gets nulls.
    """
    chunks = checkpoint_eagerly(
        chunks.drop("sequence_id", "offset").select(struct("*").alias("row"))
    )
    valid_length = when(col("row.length").between(1, capacity), col("row.length"))
    lengths_df = chunks.select(
        "row", valid_length.alias("length"), "row.doc_id", "row.piece"
    )
    length_counts = dict(
        lengths_df.where(col("length").isNotNull()).groupBy("length").count().collect()
    )
    placements = np.array(
        best_fit_decreasing(length_counts, capacity) or [Placement(0, 1, 0, 1, 0)],
        np.int64,
    )
    broadcast_plan = chunks.sparkSession.sparkContext.broadcast(placements)

    @arrow_udf("sequence_id long, offset long")
    def assign_bins(positions):
        ranks = positions.to_numpy() - 1
        row_placements = broadcast_plan.value[
            np.searchsorted(broadcast_plan.value[:, 0], ranks, side="right") - 1
        ]
        first_rank, lengths, first_bin, per_bin, offset = row_placements.T
        bins, slots = np.divmod(ranks - first_rank, per_bin)
        return pa.StructArray.from_arrays(
            [first_bin + bins, offset + slots * lengths], ["sequence_id", "offset"]
        )

    ranked_df = with_row_number(
        lengths_df, "position", [desc_nulls_last("length"), "doc_id", "piece"]
    )
    packed_df = ranked_df.select(
        "row", when(col("length").isNotNull(), assign_bins("position")).alias("place")
    )
    return packed_df.select("row.*", "place.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk)
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
