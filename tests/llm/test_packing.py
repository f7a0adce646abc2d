"""Tests that histogram-based packing matches chunk-by-chunk best-fit decreasing and preserves every token."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from account_pulse.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    chunk_documents,
    pack_chunks,
)
from account_pulse.llm.vocabulary import TOKEN_ID_DTYPE
from tests.helpers import make_df, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, prose


def compute_bin_fills_brute_force(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            (fill, bin_index)
            for bin_index, fill in enumerate(fills)
            if fill + length <= capacity
        ]
        if candidate_bins:
            fills[max(candidate_bins)[1]] += length
        else:
            fills.append(length)
    return sorted(fills)


def validate_and_get_bin_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=150)
        )
    )
)
def test_plan_matches_reference_best_fit_decreasing(case):
    capacity, lengths = case
    plan = best_fit_decreasing(Counter(lengths), capacity)
    placements = []
    for rank, length in enumerate(sorted(lengths, reverse=True)):
        step = max(step for step in plan if step.first_rank <= rank)
        bin_offset, slot = divmod(rank - step.first_rank, step.per_bin)
        placements.append(
            (step.first_bin + bin_offset, step.offset + slot * length, length)
        )
    assert validate_and_get_bin_fills(placements) == compute_bin_fills_brute_force(
        lengths, capacity
    )


def test_plan_stays_small_for_trillions_of_chunks():
    random = Random(1)
    assert (
        len(
            best_fit_decreasing(
                {length: random.randrange(10**9) for length in range(1, 4097)}, 4096
            )
        )
        < 20_000
    )


def test_skewed_input_matches_sequential_packing(spark, at_scale):
    random = Random(2)
    rows = [
        (i % 900, 0, random.choice([37, random.randint(1, 100)]), -1, "mine")
        for i in range(1000)
    ]
    chunks_df = make_df(
        spark, "doc_id long, piece int, length long, offset long, position string", rows
    )
    packed_df = pack_chunks(chunks_df.repartition(5), capacity=100)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "position",
        "sequence_id",
        "offset",
    ]
    placements = collect_rows(packed_df, "sequence_id", "offset", "length")
    assert validate_and_get_bin_fills(placements) == compute_bin_fills_brute_force(
        [row[2] for row in rows], 100
    )
    assert collect_rows(packed_df) == collect_rows(pack_chunks(chunks_df, capacity=100))


def test_preserves_all_tokens_and_splits_only_oversized_documents(
    spark, tokenizer, expected_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(prose(Random(seed), seed) for seed in range(60)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    packed_df = pack_chunks(
        chunk_documents(make_documents_df(spark, rows), tokenizer, capacity=64),
        capacity=64,
    )
    actual = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)
        assert len(ids) <= 64
        actual.update(
            zip(sequence.doc_ids, map(tuple, np.split(ids, sequence.offsets[1:])))
        )
    encoded_docs = [(doc_id, [*expected_ids(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, tuple(ids[i : i + 64]))
        for doc_id, ids in encoded_docs
        for i in range(0, len(ids), 64)
    )
    boundary_df = packed_df.where(
        f"doc_id in ({len(EDGE_CASE_TEXTS)}, {len(EDGE_CASE_TEXTS) + 1})"
    )
    assert collect_rows(boundary_df, "piece", "start", "length") == [
        (0, 0, 64),
        (0, 0, 64),
        (1, 64, 1),
    ]


def test_handles_empty_input_and_invalid_chunk_lengths(spark, tokenizer):
    assert (
        pack_chunks(chunk_documents(make_documents_df(spark, []), tokenizer)).collect()
        == []
    )
    chunks_df = make_df(
        spark,
        "doc_id long, piece int, length long",
        [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, None, 10)],
    )
    placements = collect_rows(
        pack_chunks(chunks_df, capacity=10), "doc_id", "sequence_id", "offset"
    )
    assert placements == [(1, None, None), (2, None, None), (3, None, None), (4, 0, 0)]
