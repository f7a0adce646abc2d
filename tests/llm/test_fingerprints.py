"""Tests that Merkle root hashes distinguish texts and tree diffs locate the edits."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from account_pulse.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    diff_leaves,
    fingerprint,
    merkle_tree,
)
from tests.llm.samples import EDGE_CASE_TEXTS, evaluate_column, make_documents_df, prose

TEXTS = st.text("ab. \n\r。𝄞", max_size=30)
SAMPLE_DOCUMENT = "One. Two.\nThree.\n\nFour? Five.\n \nSix."


def extract_sentences(text):
    return [
        text[leaf.start : leaf.end]
        for s in merkle_tree(text).children
        for p in s.children
        for leaf in p.children
    ]


@given(TEXTS, TEXTS)
def test_leaves_reconstruct_text_and_roots_match_only_for_equal_texts(text_a, text_b):
    assert "".join(extract_sentences(text_a)) == text_a
    assert (merkle_tree(text_a).digest == merkle_tree(text_b).digest) == (
        text_a == text_b
    )


@given(TEXTS, TEXTS, TEXTS)
def test_tree_diff_matches_brute_force_leaf_comparison(shared, text_a, text_b):
    old = shared + text_a + shared
    new = text_b + shared
    removed, added = diff_leaves(merkle_tree(old), merkle_tree(new))
    assert Counter(old[leaf.start : leaf.end] for leaf in removed) == Counter(
        extract_sentences(old)
    ) - Counter(extract_sentences(new))
    assert Counter(new[leaf.start : leaf.end] for leaf in added) == Counter(
        extract_sentences(new)
    ) - Counter(extract_sentences(old))


def test_tree_has_section_paragraph_and_sentence_levels(spark):
    (tree,) = evaluate_column(spark, fingerprint(), [SAMPLE_DOCUMENT])
    assert Counter(node.level for node in tree.nodes) == {
        "document": 1,
        "section": 3,
        "paragraph": 4,
        "sentence": 6,
    }
    sections = [
        SAMPLE_DOCUMENT[node.start : node.end]
        for node in tree.nodes
        if node.level == "section"
    ]
    assert sections == ["One. Two.\nThree.\n\n", "Four? Five.\n \n", "Six."]
    assert tree.root == tree.nodes[0].digest.hex()


def test_compare_versions_reports_edit_spans_and_similarity(spark):
    versions = [
        SAMPLE_DOCUMENT,
        "𝄞 New. " + SAMPLE_DOCUMENT,
        SAMPLE_DOCUMENT.replace("Five", "5"),
        "Four? Five.\n \nOne. Two.\nThree.\n\nSix.",
        None,
    ]
    unchanged, inserted, changed, moved, deleted = evaluate_column(
        spark, compare_versions(lit(SAMPLE_DOCUMENT), "text"), versions
    )
    assert (
        unchanged.likeness,
        unchanged.removed,
        unchanged.added,
        unchanged.new_root,
    ) == (1, [], [], unchanged.old_root)
    assert (inserted.removed, inserted.added, inserted.likeness) == (
        [],
        [(0, 7)],
        pytest.approx(72 / 79),
    )
    assert [SAMPLE_DOCUMENT[start:end] for start, end in changed.removed] == [
        "Five.\n \n"
    ]
    assert (moved.likeness, moved.added) == (1, []) and moved.new_root != moved.old_root
    assert (deleted.likeness, deleted.removed) == (0, [(0, len(SAMPLE_DOCUMENT))])


def test_stored_fingerprint_diff_matches_text_diff(spark, tmp_path):
    versions = [
        SAMPLE_DOCUMENT,
        "𝄞 New. " + SAMPLE_DOCUMENT,
        SAMPLE_DOCUMENT.replace("Five", "5"),
        *EDGE_CASE_TEXTS,
    ]
    old = fingerprint(lit(SAMPLE_DOCUMENT))
    new = when(col("text").isNotNull(), fingerprint())
    fingerprints_df = make_documents_df(spark, enumerate(versions)).select(
        "doc_id", old.alias("old"), new.alias("new")
    )
    fingerprints_df.write.parquet(str(tmp_path / "crawl"))
    diff_df = spark.read.parquet(str(tmp_path / "crawl")).select(
        "doc_id", compare_fingerprints("old", "new")
    )
    expected = evaluate_column(
        spark, compare_versions(lit(SAMPLE_DOCUMENT), "text"), versions
    )
    assert dict(diff_df.collect()) == dict(enumerate(expected))


def test_locates_edit_in_text_without_punctuation():
    text = " ".join(map(str, range(1000)))
    (removed,), _ = diff_leaves(
        merkle_tree(text), merkle_tree(text.replace(" 500 ", " D "))
    )
    assert text[removed.start : removed.end].split() == [*map(str, range(496, 512))]


def test_handles_nulls_duplicates_long_text_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, prose(Random(1), 250_000)]
    roots = evaluate_column(spark, fingerprint()["root"], texts * 2)
    assert (
        roots[: len(texts)] == roots[len(texts) :]
        and roots[0] == roots[1]
        and len(set(roots)) == len(texts) - 1
    )
    assert set(
        evaluate_column(spark, compare_versions("text", "text")["likeness"], texts)
    ) == {1}
    assert make_documents_df(spark, []).select(fingerprint()).collect() == []
