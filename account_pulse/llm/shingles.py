"""Word shingling, MinHash signatures and exact Jaccard matching of shingle sets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from account_pulse.llm.tasks import splitmix64

SHINGLE_DTYPE = np.dtype("<u8")

Counts = TypeVar("Counts", np.ndarray, Column)

_SHINGLES_PER_BATCH = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_set(text: bytes, ngram_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the word n-grams in a UTF-8 text.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    ``ngram_size`` words yields one shingle, or none if it has no words.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, text.lower().split()), SHINGLE_DTYPE
    )
    num_shingles = max(len(word_hashes) - ngram_size + 1, min(len(word_hashes), 1))
    hashes = np.zeros(num_shingles, SHINGLE_DTYPE)
    for offset in range(min(ngram_size, len(word_hashes))):
        hashes = (
            hashes
            ^ (hashes >> np.uint64(29))
            ^ word_hashes[offset : offset + num_shingles]
        ) * _HASH_MULTIPLIER
    hashes.sort()
    return (
        hashes[np.append(True, hashes[1:] != hashes[:-1])] if num_shingles else hashes
    )


def generate_hash_multipliers(num_hashes: int, seed: int) -> np.ndarray:
    """Return a column vector of odd multipliers, each defining a permutation of the 32-bit integers."""
    return (
        splitmix64(
            np.arange(num_hashes, dtype=np.uint64)
            + splitmix64(np.array([seed + 1], np.uint64))
        )
        | 1
    ).astype("u4")[:, None]


def compute_minhash(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature with 16 bits per hash function.

    The fraction of matching values in two signatures estimates the sets' Jaccard similarity.
    """
    values = (shingles >> np.uint64(32)).astype(np.uint32) | 1
    batches = (
        values[start : start + _SHINGLES_PER_BATCH]
        for start in range(0, len(values), _SHINGLES_PER_BATCH)
    )
    min_hashes = np.minimum.reduce(
        [(multipliers * batch).min(axis=1) for batch in batches]
    )
    return ((min_hashes * np.uint32(0x9E3779B1)) >> 16).astype(">u2")


def can_reach_threshold(
    shared_count: Counts, set_size: Counts, threshold_pct: int
) -> Counts:
    """Check whether a set can reach the Jaccard threshold if only ``shared_count`` of its shingles occur elsewhere."""
    return 100 * shared_count >= threshold_pct * set_size


def has_low_overlap(
    shared_count: Counts, set_size: Counts, threshold_pct: int
) -> Counts:
    """Check whether a set can only match sets with fewer unshared shingles. Two low-overlap sets never match."""
    return 100 * shared_count < threshold_pct * (2 * set_size - shared_count)


def find_spanning_edges(
    shingle_sets: Sequence[np.ndarray], component_ids: np.ndarray, threshold_pct: int
) -> tuple[list[int], list[int]]:
    """Return the sources and targets of edges that span each connected component of the similarity graph.

    Two sets are adjacent if their Jaccard similarity is at least ``threshold_pct`` percent. Sets with the
    same value in ``component_ids`` are already connected and are not compared. The search expands one
    component at a time and compares each set only with unvisited sets, so a dense cluster takes about one
    pass. Low-overlap sets are compared only while an unvisited high-overlap set remains.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
    set_ids, shingle_ids = (
        set_ids[doc_freqs[shingle_ids] > 1],
        shingle_ids[doc_freqs[shingle_ids] > 1],
    )
    shared_shingles = np.split(
        shingle_ids, np.searchsorted(set_ids, np.arange(1, len(shingle_sets)))
    )
    overlap_args = (
        np.bincount(set_ids, minlength=len(shingle_sets)),
        sizes,
        threshold_pct,
    )
    unvisited, high_overlap = can_reach_threshold(*overlap_args), ~has_low_overlap(
        *overlap_args
    )
    in_source = np.zeros(len(doc_freqs), bool)
    sources, targets = [], []

    def visit_components(indices: np.ndarray) -> list[int]:
        nonlocal set_ids, shingle_ids
        newly_visited = np.flatnonzero(
            unvisited & np.isin(component_ids, component_ids[indices])
        )
        unvisited[newly_visited] = False
        set_ids, shingle_ids = (
            set_ids[unvisited[set_ids]],
            shingle_ids[unvisited[set_ids]],
        )
        return newly_visited.tolist()

    while (unvisited & high_overlap).any():
        frontier = visit_components(np.flatnonzero(unvisited & high_overlap)[:1])
        while frontier and len(set_ids):
            source = frontier.pop()
            if not high_overlap[source] and not (unvisited & high_overlap).any():
                continue
            in_source[shared_shingles[source]] = True
            intersections = np.bincount(
                set_ids[in_source[shingle_ids]], minlength=len(shingle_sets)
            )
            in_source[shared_shingles[source]] = False
            matches = np.flatnonzero(
                100 * intersections
                >= threshold_pct * (sizes + sizes[source] - intersections)
            )
            if len(matches):
                sources += [source] * len(matches)
                targets += matches.tolist()
                frontier += visit_components(matches)
    return sources, targets
