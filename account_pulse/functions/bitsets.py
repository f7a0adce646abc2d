"""Bitsets of small integers, such as the days of a year, stored as arrays of 64-bit words.

Unlike ``collect_set``, their aggregation buffer has a fixed size, so Spark can use hash
aggregation, partially aggregate before the shuffle and keep streaming state compact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    get,
    length,
    lit,
    lpad,
    regexp_extract_all,
    reverse,
    rtrim,
    shiftleft,
    split,
    struct,
    substring,
    transform,
    when,
)

_WORD_BITS = 64


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("long"), position)


def weighted_bit_count(word: Column, weights: Sequence[int]) -> Column:
    """Sum ``weights[position]`` over the set bits of a word, using one popcount per bit of the weights."""
    terms = []
    for bit in range(max(weights).bit_length()):
        mask = sum(
            1 << position
            for position, weight in enumerate(weights)
            if weight >> bit & 1
        )
        terms.append(shiftleft(bit_count(word.bitwiseAND(mask)), bit))
    return reduce(add, terms)


def collect(position: Column, size: int) -> Column:
    """Aggregate ``position`` values in the range 0 to ``size - 1`` into a bitset."""
    words = [
        bit_or(
            when(
                position.between(offset, offset + _WORD_BITS - 1),
                bit_mask(position - offset),
            ).otherwise(0)
        )
        for offset in range(0, size, _WORD_BITS)
    ]
    return array(*words)


def contains(bitset: Column, position: Column) -> Column:
    """Check whether ``position`` is set in a bitset from :func:`collect`; null if the bitset is null."""
    word = get(bitset, (position / _WORD_BITS).cast("int"))
    return bit_get(word, position % _WORD_BITS) == 1


def _to_bit_string(bitset: Column, size: int) -> Column:
    """Convert a bitset to a string of ``size`` bits. String functions find runs much faster than a per-bit loop."""
    words = transform(bitset, lambda word: reverse(lpad(F.bin(word), _WORD_BITS, "0")))
    return substring(array_join(words, ""), 1, size)


def longest_gap(bitset: Column, size: int) -> Column:
    """Return the length of the longest run of unset bits in the first ``size`` positions."""
    return length(array_max(split(_to_bit_string(bitset, size), "1"))).cast("long")


def find_gaps(bitset: Column, size: int, min_length: int) -> Column:
    """Return the ``first`` and ``last`` position of each maximal run of at least ``min_length`` unset bits."""
    # Segments are contiguous from position 0, and each one ends with a gap.
    segments = regexp_extract_all(
        _to_bit_string(bitset, size), lit(rf"\G.*?0{{{min_length},}}"), 0
    )

    def get_gap_bounds(_segment: Column, index: Column) -> Column:
        prefix = array_join(F.slice(segments, 1, index + 1), "")
        return struct(
            length(rtrim(prefix, lit("0"))).alias("first"),
            (length(prefix) - 1).alias("last"),
        )

    return transform(segments, get_gap_bounds)
