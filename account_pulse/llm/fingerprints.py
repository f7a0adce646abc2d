"""Document fingerprints as Merkle trees.

A text is split into sections at blank lines, sections into paragraphs at line breaks, and paragraphs
into sentences. Separators stay with the preceding segment, so concatenating the leaves reproduces the
text. Each node hashes its children's digests: equal roots mean equal texts, and two versions are diffed
by descending only into subtrees missing from the other tree. Subtrees are matched by digest rather than
by position, so an insertion does not mark everything after it as changed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

from pyspark.sql import Column

from account_pulse.llm.tasks import apply_row_udf, apply_text_udf

LEVELS = ("document", "section", "paragraph", "sentence")

# Longer sentences are split into several leaves, so edits can be located even in unpunctuated text.
MAX_SENTENCE_WORDS = 16

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_COMPARISON_SCHEMA = f"old_root string, new_root string, likeness double, removed {_SPANS_TYPE}, added {_SPANS_TYPE}"
_NODES_TYPE = "array<struct<level: string, start: long, end: long, digest: binary>>"
_SENTENCE_PATTERN = re.compile(
    rf"(?:[^\s。]*+(?<![.!?])\s++){{0,{MAX_SENTENCE_WORDS - 1}}}+[^\s。]*+。?\s*+"
)
# One pattern per level; the end of each match is a boundary between child nodes.
_BOUNDARY_PATTERNS = (
    re.compile(r"\n(?:[^\S\n]*+\n)++"),
    re.compile(r"\n\s*"),
    _SENTENCE_PATTERN,
)


class MerkleNode(NamedTuple):
    """A tree node covering the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    digest: bytes
    start: int
    end: int
    children: list[MerkleNode]


@lru_cache(maxsize=4)
def merkle_tree(text: str) -> MerkleNode:
    """Build the Merkle tree of a text. Recent trees are cached, as one text is often compared with several."""
    return _build_subtree(text, 0, len(text), 0)


def _build_subtree(text: str, start: int, end: int, level: int) -> MerkleNode:
    if level == len(_BOUNDARY_PATTERNS):
        children, content = [], text[start:end].encode()
    else:
        boundaries = [
            start,
            *map(re.Match.end, _BOUNDARY_PATTERNS[level].finditer(text, start, end)),
            end,
        ]
        children = [
            _build_subtree(text, left, right, level + 1)
            for left, right in zip(boundaries, boundaries[1:])
            if left < right
        ]
        content = b"".join([child.digest for child in children])
    # Hash the depth for domain separation, so leaf text cannot collide with a list of child digests.
    return MerkleNode(
        blake2b(content, digest_size=16, node_depth=level).digest(),
        start,
        end,
        children,
    )


def diff_leaves(
    old: MerkleNode, new: MerkleNode
) -> tuple[list[MerkleNode], list[MerkleNode]]:
    """Return the removed and added sentences. Each occurrence of a repeated sentence needs its own match."""
    removed, added = [old], [new]
    for level in LEVELS:
        removed, added = _subtract_nodes(removed, added), _subtract_nodes(
            added, removed
        )
        if level != LEVELS[-1]:
            removed, added = (
                [child for node in nodes for child in node.children]
                for nodes in (removed, added)
            )
    return removed, added


def _subtract_nodes(
    nodes: list[MerkleNode], other_nodes: list[MerkleNode]
) -> list[MerkleNode]:
    digest_counts = Counter([node.digest for node in other_nodes])
    unmatched = []
    for node in nodes:
        if digest_counts.get(node.digest):
            digest_counts[node.digest] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _leaves_to_spans(leaves: list[MerkleNode]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for _, start, end, _ in leaves:
        spans.append(
            (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
        )
    return spans


def _walk(node: MerkleNode, level: int = 0) -> Iterator[tuple]:
    yield LEVELS[level], node.start, node.end, node.digest
    for child in node.children:
        yield from _walk(child, level + 1)


def _compute_fingerprint(text: str) -> tuple:
    tree = merkle_tree(text)
    return tree.digest.hex(), list(_walk(tree))


def _deserialize_tree(serialized: dict | None) -> MerkleNode:
    if serialized is None:
        return merkle_tree("")
    path: list[MerkleNode] = []
    for entry in serialized["nodes"]:
        node = MerkleNode(entry["digest"], entry["start"], entry["end"], [])
        del path[LEVELS.index(entry["level"]) :]
        if path:
            path[-1].children.append(node)
        path.append(node)
    return path[0]


def _compare(old: MerkleNode, new: MerkleNode) -> tuple:
    removed, added = map(_leaves_to_spans, diff_leaves(old, new))
    changed_length = sum(end - start for start, end in removed + added)
    return (
        old.digest.hex(),
        new.digest.hex(),
        1 - changed_length / max(old.end + new.end, 1),
        removed,
        added,
    )


def fingerprint(text_col: Column | str = "text") -> Column:
    """Fingerprint the full text, returning a struct of the hex ``root`` digest and all ``nodes`` in pre-order.

    Each node has a ``level``, a ``digest`` and the code-point offsets ``start`` and ``end`` (zero-based,
    end exclusive). Null text is treated as empty and gives a root with no children. Identical texts, such
    as those in duplicate rows, give identical trees.
    """
    return apply_text_udf(
        _compute_fingerprint, f"root string, nodes {_NODES_TYPE}", text_col
    )


def compare_versions(old_col: Column | str, new_col: Column | str) -> Column:
    """Diff two texts into a struct of ``old_root``, ``new_root``, ``likeness``, and ``removed`` and ``added`` spans.

    ``likeness`` is the fraction of both texts' code points that lie in matching subtrees: 1 for identical
    texts, including two null or empty ones, and 0 if no sentence is shared. Text that only moved changes the
    root but does not appear in any span.
    """
    return apply_text_udf(
        lambda old, new: _compare(merkle_tree(old), merkle_tree(new)),
        _COMPARISON_SCHEMA,
        old_col,
        new_col,
    )


def compare_fingerprints(old_col: Column | str, new_col: Column | str) -> Column:
    """Diff two :func:`fingerprint` columns, returning the same result as :func:`compare_versions`.

    This allows comparing a new crawl with the previous crawl's stored fingerprints without retaining its
    texts. A null fingerprint is treated as that of an empty text.
    """
    return apply_row_udf(
        lambda old, new: _compare(_deserialize_tree(old), _deserialize_tree(new)),
        _COMPARISON_SCHEMA,
        old_col,
        new_col,
    )
