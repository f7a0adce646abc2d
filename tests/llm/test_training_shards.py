"""Test that shards store each token exactly once, are shuffled by key and can be read starting from any slot."""

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest

from account_pulse.llm.training_shards import (
    MANIFEST_FILE,
    ShardLayout,
    permute,
    read_sequences,
    write_training_shards,
)
from tests.helpers import SimulatedCrash, crash_before_commit_marker
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, prose

LAYOUT = ShardLayout(sequence_length=64, sequences_per_shard=16)
EOS_TOKEN_ID = 60_000
ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *(prose(Random(seed), 3 * seed) for seed in range(50))]
    ),
    (3, "one"),
    (None, "no id"),
]


def read_stored_sequences(shard_dir, first_slot=0):
    return [
        sequence.tolist() for sequence in read_sequences(str(shard_dir), first_slot)
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permute_is_a_bijection(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_pseudorandom_and_deterministic_per_key():
    first, second = (permute(np.arange(5000), 5000, key) for key in ("one", "two"))
    assert (
        np.abs(
            np.corrcoef([np.arange(4999), first[:-1], first[1:], second[1:]])
            - np.eye(4)
        ).max()
        < 0.06
    )
    assert permute(np.array([4321]), 5000, "one")[0] == first[4321]
    assert permute(np.array([10**15]), 10**15 + 1, "one")[0] <= 10**15
    with pytest.raises(ValueError, match="below 5"):
        permute(np.array([5]), 5, "one")


def test_shards_round_trip_all_documents_and_match_index(
    spark, tokenizer, expected_ids, tmp_path
):
    index = sorted(
        write_training_shards(
            make_documents_df(spark, ROWS),
            tokenizer,
            str(tmp_path),
            LAYOUT,
            EOS_TOKEN_ID,
        ).collect()
    )
    sequences = read_stored_sequences(tmp_path)
    assert [row.slot for row in index] == list(range(len(sequences)))
    slots = permute(np.array([row.sequence for row in index]), len(index), LAYOUT.key)
    assert slots.tolist() == [row.slot for row in index]
    shards = [path.read_bytes() for path in sorted(tmp_path.glob("run-*/shard-*.bin"))]
    assert {len(shard) for shard in shards[:-1]} == {16 * 128}
    assert all(
        crc32(shards[row.shard][row.byte_offset :][:128]) == row.ids_crc32
        for row in index
    )

    doc_counts, token_ids = Counter(), []
    for row in sorted(index, key=lambda row: row.sequence):
        doc_ids = iter(row.doc_ids)
        assert set(sequences[row.slot][row.n_tokens :]) <= {EOS_TOKEN_ID}
        for token in sequences[row.slot][: row.n_tokens]:
            token_ids.append(token)
            if token == EOS_TOKEN_ID:
                doc_counts[next(doc_ids), tuple(token_ids)] += 1
                token_ids = []
    assert doc_counts == Counter(
        (doc_id, (*expected_ids(text), EOS_TOKEN_ID)) for doc_id, text in ROWS
    )
    assert all(
        read_stored_sequences(tmp_path, slot) == sequences[slot:]
        for slot in (1, 16, 37, len(sequences))
    )


def test_shards_depend_on_key_but_not_on_partitioning(
    spark, settings, tokenizer, tmp_path
):
    def write_and_read(dir_name, docs_df, layout):
        write_training_shards(docs_df, tokenizer, str(tmp_path / dir_name), layout)
        return read_stored_sequences(tmp_path / dir_name)

    baseline = write_and_read("first", make_documents_df(spark, ROWS), LAYOUT)
    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        write_and_read(
            "with a space", make_documents_df(spark, ROWS[::-1]).repartition(5), LAYOUT
        )
        == baseline
    )
    assert (
        write_and_read(
            "other", make_documents_df(spark, ROWS), ShardLayout(64, 16, "epoch-1")
        )
        != baseline
    )


def test_handles_empty_input_large_token_ids_and_crash_before_commit(
    spark, tokenizer, expected_ids, tmp_path
):
    assert (
        write_training_shards(
            make_documents_df(spark, []), tokenizer, str(tmp_path), LAYOUT
        ).collect()
        == []
    )
    assert read_stored_sequences(tmp_path) == []
    write_training_shards(
        make_documents_df(spark, [(1, "one")]),
        tokenizer,
        str(tmp_path),
        ShardLayout(3, 1),
        end_id=70_000,
    )
    with crash_before_commit_marker(MANIFEST_FILE), pytest.raises(SimulatedCrash):
        write_training_shards(
            make_documents_df(spark, ROWS), tokenizer, str(tmp_path), LAYOUT
        )
    assert read_stored_sequences(tmp_path) == [[*expected_ids("one"), 70_000, 70_000]]
