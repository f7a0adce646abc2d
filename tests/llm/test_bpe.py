"""Tests that backtracking encoding matches standard BPE merging and decoding matches the ``tokenizers`` library."""

import json
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from account_pulse.llm import vocabulary, word_table
from account_pulse.llm.bpe import (
    DEFAULT_TOKENIZER_FILE,
    decode_documents,
    encode_documents,
)
from account_pulse.llm.vocabulary import TOKEN_ID_DTYPE, BacktrackingEncoder, Vocabulary
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, prose


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request, tokenizer_dir):
    tokenizer_json = Path(tokenizer_dir, request.param).read_text(encoding="utf-8")
    return Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_tokenizers_match(tokenizer_pair, text):
    vocab, reference = tokenizer_pair
    (ids,), expected = (
        vocab.encode([text]),
        reference.encode(text, add_special_tokens=False).ids,
    )
    assert np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() == expected
    assert vocab.decode(ids) == reference.decode(expected, skip_special_tokens=False)


def test_edge_case_texts_match_reference(both):
    for text in [*EDGE_CASE_TEXTS[1:], prose(Random(1), 3000)]:
        assert_tokenizers_match(both, text)


def test_fast_path_characters_match_reference(both):
    for code in range(0x400):
        assert_tokenizers_match(
            both,
            f"A{chr(code)}b {chr(code)} .{chr(code)}'s '{chr(code)} 1{chr(code)}{chr(code)}.",
        )


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("aAbst' .\n1é\u0301<|"))
def test_arbitrary_text_matches_reference(both, text):
    assert_tokenizers_match(both, text)


@pytest.mark.parametrize("seed", range(30))
def test_backtracking_matches_naive_bpe_on_random_merges(seed):
    random = Random(seed)
    token_strings = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        left, right = (int(random.random() ** 2 * len(token_strings)) for _ in range(2))
        if token_strings[left] + token_strings[right] not in token_strings:
            merges.append((left, right, len(token_strings)))
            token_strings.append(token_strings[left] + token_strings[right])
    encoder = BacktrackingEncoder(dict(enumerate(token_strings)), merges)
    pair_ids = {(a, b): c for a, b, c in merges}
    for word in [
        *token_strings,
        *("".join(random.choices("aaabbc", k=40)) for _ in range(50)),
    ]:
        tokens = [token_strings.index(letter) for letter in word]
        while candidates := [
            (pair_ids[pair], i)
            for i, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in pair_ids
        ]:
            token, i = min(candidates)
            tokens[i : i + 2] = [token]
        assert encoder.encode(word) == tokens


def test_cache_eviction_does_not_change_token_ids(
    tokenizer_dir, expected_ids, monkeypatch
):
    monkeypatch.setattr(vocabulary, "REMEMBERED_BYTES", 10_000)
    monkeypatch.setattr(vocabulary, "REMEMBERED_PAIRS", 30)
    small_cache_vocab = Vocabulary(
        Path(tokenizer_dir, DEFAULT_TOKENIZER_FILE).read_text(encoding="utf-8")
    )
    for text in (prose(Random(seed), 300) for seed in range(5)):
        assert np.frombuffer(
            small_cache_vocab.encode([text])[0], TOKEN_ID_DTYPE
        ).tolist() == expected_ids(text)


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(word_table, "xxh3_64_intdigest", lambda word: 0)
    cache = word_table.WordEncodingCache(bytes.upper, max_bytes=1000)
    for words in ([b"a", b"b"], [b"b", b"", b"a"], []):
        assert cache.results(pa.array(words, pa.binary())).to_pylist() == [
            word.upper() for word in words
        ]


def test_decode_skips_unknown_ids(both):
    vocab, reference = both
    assert vocab.decode(
        np.array([5, 10**6, 6], TOKEN_ID_DTYPE).tobytes()
    ) == reference.decode([5, 10**6, 6], skip_special_tokens=False)


def test_rejects_unsupported_tokenizer_config(tokenizer_dir):
    spec = json.loads(
        Path(tokenizer_dir, DEFAULT_TOKENIZER_FILE).read_text(encoding="utf-8")
    )
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(json.dumps(spec))


def test_encodes_and_decodes_nulls_duplicates_and_long_text(
    spark, tokenizer, expected_ids
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(Random(2), 200_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    encoded_df = encode_documents(
        make_documents_df(spark, rows), tokenizer, round_trip=True
    )
    actual = [
        (row.doc_id, row.n_tokens, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist())
        for row in encoded_df.collect()
    ]
    assert actual == [
        (doc_id, len(ids := expected_ids(text)), ids) for doc_id, text in rows
    ]
    assert (
        decode_documents(encoded_df, tokenizer).collect()
        == encoded_df.select("doc_id", "decoded").collect()
    )


def test_handles_empty_input_null_ids_and_invalid_utf8(spark, tokenizer, expected_ids):
    assert encode_documents(make_documents_df(spark, []), tokenizer).collect() == []
    null_ids_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(None).cast("binary").alias("ids")
    )
    assert decode_documents(null_ids_df, tokenizer).first().text == ""
    invalid_utf8_df = null_ids_df.withColumn("text", lit(b"a\xffb").cast("string"))
    assert encode_documents(invalid_utf8_df, tokenizer).first().n_tokens == len(
        expected_ids("a\ufffdb")
    )
