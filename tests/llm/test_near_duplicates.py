"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, sequence, size, transform, when

from account_pulse.llm import near_duplicates
from account_pulse.llm.components import connected_components
from account_pulse.llm.lsh_forest import LshForestConfig, find_candidate_pairs
from account_pulse.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from account_pulse.llm.scratch import scratch_tables
from account_pulse.llm.shingles import (
    generate_hash_multipliers,
    compute_shingle_set,
    compute_minhash,
    find_spanning_edges,
)
from tests.helpers import make_df, normalize_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, WORDS, make_documents_df, prose


def reference_shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(ids, edges):
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(sets):
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    return [
        (a, b)
        for a, b, overlap in pairs
        if overlap and 4 * overlap >= 3 * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def deduplicate_brute_force(rows):
    shingles = {doc_id: reference_shingles(text) for doc_id, text in rows}
    return normalize_rows(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(
            shingles, find_similar_pairs(shingles)
        ).items()
    )


def apply_random_edits(random, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[random.randrange(len(words))] = random.choice(WORDS)
    return " ".join(words)


def assign_random_ids(random, texts):
    return list(zip(random.sample(range(-1000, 10**6), len(texts)), texts))


@given(st.text("aAbÉé \t\x1c\u00a0", max_size=60))
def test_shingle_count_matches_reference(text):
    assert len(compute_shingle_set(text.encode(), 5)) == len(reference_shingles(text))


def test_minhash_estimates_jaccard_similarity():
    multipliers = generate_hash_multipliers(240, seed=0)
    estimates = []
    for seed in range(200):
        words = Random(seed).sample(WORDS, 84)
        signature_a, signature_b = (
            compute_minhash(
                compute_shingle_set(" ".join(part).encode(), 5), multipliers
            )
            for part in (words, words[:64])
        )
        estimates.append((signature_a == signature_b).mean())
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) < 1.2 * (0.75 * 0.25 / 240) ** 0.5


@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=25),
    st.integers(1, 25),
)
def test_spanning_edges_preserve_connected_components(sets, n_components):
    initial_labels = np.arange(len(sets)) % n_components
    spanning_edges = list(
        zip(
            *find_spanning_edges(
                [np.array(sorted(members)) for members in sets], initial_labels, 75
            )
        )
    )
    all_edges = find_similar_pairs(dict(enumerate(sets)))
    initial_edges = list(enumerate(initial_labels))
    assert {tuple(sorted(edge)) for edge in spanning_edges} <= set(all_edges)
    assert find_connected_components(
        range(len(sets)), spanning_edges + initial_edges
    ) == find_connected_components(range(len(sets)), all_edges + initial_edges)


def test_lsh_forest_uses_longer_prefix_in_dense_regions():
    sparse = [(0, 1, 1), (0, 1, 2), (0, 1, 3)]
    dense = [(0, 2, 1)] * 3 + [(0, 2, 2)] * 3
    pairs = set(
        zip(
            *find_candidate_pairs(
                np.array([*sparse, *dense, (1, 2, 2)]),
                LshForestConfig(2, 2, 1, neighbours=2),
            )
        )
    )
    assert pairs == {
        (0, 1),
        (0, 2),
        (1, 2),
        (3, 4),
        (3, 5),
        (4, 5),
        (5, 6),
        (6, 7),
        (6, 8),
        (7, 8),
    }


def test_connected_components_on_long_chain_and_star_graph(spark, at_scale):
    chain = Random(1).sample(range(1000), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 4000)),
        (7000, 7000),
        *[(8001, 8000)] * 2,
    ]
    with scratch_tables(spark, "test") as store:
        actual = collect_rows(
            connected_components(
                make_df(spark, "a long, b long", edges).repartition(8), store
            )
        )
    expected = [
        *((node, min(chain)) for node in chain),
        *((node, 2000) for node in [*range(2000, 4000), 5000]),
    ]
    assert actual == sorted(
        pair for pair in [*expected, (8001, 8000)] if pair[0] != pair[1]
    )


def test_threshold_pairs_chains_boilerplate_and_edge_cases_match_brute_force(spark):
    random = Random(2)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "Größe", "GRÖßE"]
    boilerplate = prose(random, 60)
    revision = prose(random, 80)
    for _ in range(40):
        # The first 34 of 44 words contain exactly 75% of the shingles, which is the similarity threshold.
        words = random.sample(WORDS, 44)
        revision = apply_random_edits(random, revision, 2)
        texts += [" ".join(words), " ".join(words[:34]), " ".join(words[11:]), revision]
    texts += [
        f"{boilerplate} {prose(random, random.randint(1, 60))}" for _ in range(200)
    ]
    texts += [
        long_text := prose(random, 200_000),
        apply_random_edits(random, long_text, 1000),
    ]
    rows = assign_random_ids(random, texts)
    assert collect_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows))
    ) == deduplicate_brute_force(rows)


def test_multi_block_cluster_with_borderline_variants_matches_brute_force(
    spark, at_scale
):
    random = Random(3)
    original = prose(random, 100)
    rows = assign_random_ids(
        random,
        [original] * 150
        + [
            apply_random_edits(random, original, random.randint(1, 5))
            for _ in range(300)
        ],
    )
    expected = deduplicate_brute_force(rows)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 250
    assert (
        collect_rows(
            find_near_duplicate_groups(
                make_documents_df(spark, rows), NearDuplicateConfig(block_shingles=3000)
            )
        )
        == expected
    )


def test_templated_documents_just_below_threshold_avoid_all_pairs_block_comparison(
    spark, at_scale, monkeypatch
):
    random = Random(4)
    original_compare = near_duplicates._compare
    tile_assignment_counts = []

    def compare_spy(sets, tiles, config):
        tile_assignment_counts.append(sets.agg(F.sum(size(tiles))).first()[0])
        return original_compare(sets, tiles, config)

    def fill_template(n_words):
        return " ".join(template + random.sample(WORDS, n_words))

    # Two documents with 20 extra words share 100 of 140 shingles. One with 15 matches those with 18, but not 20.
    template = random.sample(WORDS, 104)
    texts = [fill_template(n_words) for n_words in [20] * 400 + [18] * 5 + [15]]
    rows = assign_random_ids(
        random, [*texts, *(f"{text} signed" for text in texts[:6])]
    )
    expected = deduplicate_brute_force(rows)
    assert sum(is_kept for *_, is_kept in expected) == 401
    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    assert (
        collect_rows(
            find_near_duplicate_groups(
                make_documents_df(spark, rows), NearDuplicateConfig(block_shingles=2000)
            )
        )
        == expected
    )
    assert sum(tile_assignment_counts) < 6 * len(rows)


def test_finds_threshold_pair_among_documents_sharing_boilerplate(spark):
    # The first two texts share 25 of 33 shingles. The rest have the same 25 plus 18 to 30 unique shingles.
    boilerplate = " ".join(Random(5).sample(WORDS, 29))
    doc_id = col("id")
    positions = sequence(lit(1), when(doc_id < 2, 4).otherwise(18 + doc_id % 13))
    unique_words = transform(
        positions, lambda position: concat_ws("x", doc_id, position)
    )
    docs_df = spark.range(100_002).select(
        doc_id.alias("doc_id"),
        concat_ws(" ", lit(boilerplate), unique_words).alias("text"),
    )
    groups_df = find_near_duplicate_groups(docs_df)
    assert (
        collect_rows(groups_df.where(~col("kept"))) == [(1, 29, 0, False)]
        and groups_df.count() == 100_002
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = make_documents_df(
        spark,
        [
            (2, "a b"),
            (2, "a b"),
            (3, "A  b"),
            (3, "A  b"),
            (None, "a b"),
            (None, "a b"),
            (4, None),
        ],
    )
    assert collect_rows(find_near_duplicate_groups(docs_df)) == [
        *[(None, 1, None, True)] * 2,
        *[(2, 1, 2, True)] * 2,
        *[(3, 1, 2, False)] * 2,
        (4, 0, 4, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (None, "a b"),
        (2, "a b"),
        (4, None),
    ]
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
