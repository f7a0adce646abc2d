"""Detect licences by the Dice coefficient of word bigrams, using only built-in Spark functions.

A licence may be a whole file or any part of a long page, so every sequence of consecutive segments (lines
or sentences) is a candidate passage. Dice is ``2 * shared / (a + b)`` for sets of ``a`` and ``b`` bigrams.
Reaching a threshold ``t`` therefore requires ``t / (2 - t) <= a / b <= (2 - t) / t``. This size filter
prunes most templates and is the only limit on passage length. A match also needs at least ``t / (2 - t)``
of a template's bigrams, so it must contain one of a few *anchor* bigrams; texts without any are never
segmented. The scan needs no shuffle and runs in time linear in the text length.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from account_pulse.llm.license_templates import TEMPLATES, LicenseTemplate
from account_pulse.llm.tasks import text_of

# The templates are embedded in the query plan, which is sent to every task.
MAX_TEMPLATE_CHARACTERS = 2_000_000

# Words are sequences of letters and digits.
_WORD_CHARS = r"\p{L}\p{N}"
# Matches the end of a line or sentence. It is zero-width, so concatenating the segments reproduces the text.
_SEGMENT_BOUNDARY_PATTERN = r"(?<=[\r\n]|[.!?]\s)"
_SCAN_STATE_TYPE = (
    "struct<word: string, piece: int, recent: array<struct<bigram: string, piece: int>>, matches: array<struct<"
    "minus_dice: double, minus_shared: int, license: string, minus_length: int, first: int>>>"
)


def match_licenses(
    text_col: Column | str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold_pct: int = 80,
) -> Column:
    """Return the licences found in the full text as an array of ``license``, ``dice`` and ``passage``, best first.

    A passage matches its most similar template if Dice is at least ``threshold_pct`` percent; ties are broken
    by licence name. Each licence is listed at most once, and is dropped if its passage overlaps a longer,
    higher-scoring match (for example, BSD-3-Clause contains BSD-2-Clause). A passage starts and ends with a
    line or sentence that shares a bigram with a template, since any other could only lower its similarity.

    Null, empty or single-word text returns an empty array, as does an empty list of templates. The result
    depends only on the text, so duplicate rows get identical results.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("the least similarity must be above 0 and at most 100 percent")
    template_rows = _compute_template_bigrams(templates)
    anchor_pattern = _build_bigram_pattern(
        {
            bigram
            for row in template_rows
            for bigram in _select_anchor_bigrams(row["bigrams"], threshold_pct)
        }
    )
    template_array = _struct_array_literal(
        template_rows, "license: string, bigrams: array<string>"
    )
    vocabulary = _struct_array_literal(
        [
            {
                "all": sorted(
                    {bigram for row in template_rows for bigram in row["bigrams"]}
                )
            }
        ],
        "all: array<string>",
    )

    def scan(candidates: Column) -> Column:
        matches = _evaluate_once(
            split(text, _SEGMENT_BOUNDARY_PATTERN),
            lambda segments: _matches(segments, candidates, threshold_pct),
        )
        return when(size(candidates) > 0, matches)

    text = text_of(text_col)
    shared_bigrams = array_intersect(_extract_bigrams(text), vocabulary[0]["all"])
    candidates = _evaluate_once(
        shared_bigrams,
        lambda bigrams: _filter_candidate_templates(
            bigrams, template_array, threshold_pct
        ),
    )
    return coalesce(
        when(
            _normalize_text(text).rlike(anchor_pattern),
            _evaluate_once(candidates, scan),
        ),
        array(),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return transform(array(value), func)[0]


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and normalize "licence" to "license" and "https:" to "http:"."""
    return replace(
        replace(lower(text), lit("licence"), lit("license")),
        lit("https:"),
        lit("http:"),
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(_normalize_text(text), lit(rf"[{_WORD_CHARS}]+"), 0)


def _distinct_bigrams(words: Column) -> Column:
    n_bigrams = greatest(size(words) - 1, lit(0))
    bigrams = zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda a, b: concat(a, lit(" "), b),
    )
    return array_distinct(bigrams)


def _extract_bigrams(text: Column) -> Column:
    return _evaluate_once(_words(text), _distinct_bigrams)


def _compute_template_bigrams(templates: Sequence[LicenseTemplate]) -> list[dict]:
    """Compute each template's bigrams with the same Spark expression used for the input texts."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    template_array = _struct_array_literal(
        [template._asdict() for template in templates], "license: string, text: string"
    )
    templates_df = (
        SparkSession.active().range(1, numPartitions=1).select(inline(template_array))
    )
    return [
        row.asDict()
        for row in templates_df.select(
            "license", _extract_bigrams(col("text")).alias("bigrams")
        ).collect()
    ]


def _struct_array_literal(records: list[dict], fields: str) -> Column:
    return from_json(lit(json.dumps(records)), f"array<struct<{fields}>>")


def _select_anchor_bigrams(bigrams: list[str], threshold_pct: int) -> list[str]:
    """Select enough bigrams that every match must contain one, preferring the longest as they tend to be rare."""
    min_shared = -(len(bigrams) * threshold_pct // -(200 - threshold_pct))
    return sorted(bigrams, key=len, reverse=True)[: len(bigrams) - min_shared + 1]


def _build_bigram_pattern(bigrams: set[str]) -> str:
    """Build a regex matching any of the bigrams, grouped by first character so that most words fail fast."""
    by_initial = groupby(sorted(bigrams), lambda bigram: bigram[0])
    alternatives = "|".join(
        f"{initial}(?:{'|'.join(bigram[1:] for bigram in group)})"
        for initial, group in by_initial
    )
    return f"(?:^|[^a-z])(?:{alternatives or '(?!)'})".replace(
        " ", f"[^{_WORD_CHARS}]++"
    )


def _filter_candidate_templates(
    text_bigrams: Column, templates: Column, threshold_pct: int
) -> Column:
    """Return the templates that share enough bigrams with the full text for a passage to match."""

    def has_enough_overlap(template: Column) -> Column:
        n_shared = size(array_intersect(template["bigrams"], text_bigrams))
        return (
            n_shared * (200 - threshold_pct)
            >= greatest(size(template["bigrams"]), lit(1)) * threshold_pct
        )

    return F.filter(templates, has_enough_overlap)


def _matches(segments: Column, templates: Column, threshold_pct: int) -> Column:
    """Return the matches across all passages of consecutive segments, in the ``match_licenses`` output format."""

    def with_passage(match: Column) -> Column:
        matched_segments = F.slice(segments, match["first"] + 1, -match["minus_length"])
        content_start = array_position(
            transform(
                matched_segments, lambda segment: segment.rlike(f"[{_WORD_CHARS}]")
            ),
            True,
        )
        passage = array_join(
            F.slice(
                matched_segments, content_start.cast("int"), -match["minus_length"]
            ),
            "",
        )
        return match.withField("passage", btrim(passage, lit(" \t\r\n")))

    max_template_size = array_max(
        transform(templates["bigrams"], lambda bigrams: size(bigrams))
    )
    window_size = (
        floor(max_template_size * (200 - threshold_pct) / threshold_pct) + 1
    ).cast("int")
    scan_params = struct(
        array_distinct(flatten(templates["bigrams"])).alias("wording"),
        window_size.alias("too_many"),
    )
    best_matches = _evaluate_once(
        scan_params,
        lambda params: _find_best_passages(
            segments, templates, params["wording"], params["too_many"], threshold_pct
        ),
    )
    return _evaluate_once(transform(best_matches, with_passage), _drop_weaker_overlaps)


def _find_best_passages(
    segments: Column,
    templates: Column,
    vocabulary: Column,
    window_size: Column,
    threshold_pct: int,
) -> Column:
    """Return the best passage for each licence, best first, in a single pass over the segments.

    The scan keeps a sliding window (``recent``) of distinct bigrams, each with the latest segment in which
    it started. The bigrams of any passage ending at the current segment are a prefix of that window, however
    often they repeat. A passage with ``window_size`` or more bigrams cannot match any template, so the
    window is capped at that size.
    """

    def find_matches_ending_at(last: Column, recent: Column) -> Column:
        def match_from(first: Column) -> Column:
            bigrams = F.filter(recent, lambda entry: entry["piece"] >= first)["bigram"]

            def find_best_match(passage_bigrams: Column) -> Column:
                # Extend the passage backwards over segments that add no new bigrams.
                earliest = coalesce(
                    get(recent, size(passage_bigrams))["piece"] + 1, lit(0)
                )
                return _match_passage(
                    earliest, last, passage_bigrams, templates, threshold_pct
                )

            return _evaluate_once(bigrams, find_best_match)

        def get_start_indices(shared_bigrams: Column) -> Column:
            return array_distinct(
                F.filter(
                    recent,
                    lambda entry: array_contains(shared_bigrams, entry["bigram"]),
                )["piece"]
            )

        return array_compact(
            transform(
                _evaluate_once(
                    array_intersect(recent["bigram"], vocabulary), get_start_indices
                ),
                match_from,
            )
        )

    def build_entries(bigrams: Column, segment_index: Column) -> Column:
        return transform(
            bigrams,
            lambda bigram: struct(bigram.alias("bigram"), segment_index.alias("piece")),
        )

    def process_segment(state: Column, segment: Column) -> Column:
        words = segment["words"]
        segment_index = segment["number"]

        def build_segment_entries(segment_bigrams: Column) -> Column:
            boundary_bigram = array_compact(
                array(concat(state["word"], lit(" "), words[0]))
            )
            added = concat(
                build_entries(segment_bigrams, segment_index),
                build_entries(
                    array_except(boundary_bigram, segment_bigrams), state["piece"]
                ),
            )
            return F.slice(added, 1, window_size)

        def update_state(added: Column, bigrams: Column) -> Column:
            def build_next_state(recent: Column) -> Column:
                sorted_matches = sort_array(
                    concat(
                        state["matches"], find_matches_ending_at(segment_index, recent)
                    )
                )
                matches = when(
                    arrays_overlap(bigrams, vocabulary),
                    _evaluate_once(sorted_matches, _deduplicate_by_license),
                )
                fields = (
                    element_at(words, -1),
                    segment_index,
                    recent,
                    matches.otherwise(state["matches"]),
                )
                return struct(*fields).cast(_SCAN_STATE_TYPE)

            retained = F.filter(
                state["recent"], lambda entry: ~array_contains(bigrams, entry["bigram"])
            )
            return _evaluate_once(
                F.slice(concat(added, retained), 1, window_size), build_next_state
            )

        new_entries = _evaluate_once(_distinct_bigrams(words), build_segment_entries)
        return _evaluate_once(
            new_entries,
            lambda added: _evaluate_once(
                added["bigram"], lambda bigrams: update_state(added, bigrams)
            ),
        )

    tokenized = transform(
        segments,
        lambda segment, index: struct(
            _words(segment).alias("words"), index.alias("number")
        ),
    )
    initial_state = struct(lit(None), lit(None), array(), array()).cast(
        _SCAN_STATE_TYPE
    )
    return aggregate(
        F.filter(tokenized, lambda segment: size(segment["words"]) > 0),
        initial_state,
        process_segment,
    )["matches"]


def _match_passage(
    first: Column,
    last: Column,
    passage_bigrams: Column,
    templates: Column,
    threshold_pct: int,
) -> Column:
    """Return the best match for segments ``first`` to ``last``, or null. Scores are negated to sort best first."""
    span_fields = (first - last - 1).alias("minus_length"), first.alias("first")

    def passes_size_filter(template: Column) -> Column:
        sizes = size(passage_bigrams), size(template["bigrams"])
        return (least(*sizes) > 0) & (
            least(*sizes) * (200 - threshold_pct)
            >= greatest(*sizes).cast("long") * threshold_pct
        )

    def score_template(template: Column) -> Column:
        total_size = size(passage_bigrams) + size(template["bigrams"])

        def build_match(n_shared: Column) -> Column:
            sort_keys = (-2 * n_shared / total_size).alias("minus_dice"), (
                -n_shared
            ).alias("minus_shared")
            match = struct(
                *sort_keys, template["license"].alias("license"), *span_fields
            )
            return when(200 * n_shared >= threshold_pct * total_size, match)

        return _evaluate_once(
            size(array_intersect(passage_bigrams, template["bigrams"])), build_match
        )

    return array_min(transform(F.filter(templates, passes_size_filter), score_template))


def _deduplicate_by_license(matches: Column) -> Column:
    def keep_first_per_license(names: Column) -> Column:
        return transform(
            array_distinct(names), lambda name: matches[array_position(names, name) - 1]
        )

    return _evaluate_once(matches["license"], keep_first_per_license)


def _drop_weaker_overlaps(matches: Column) -> Column:
    def supersedes(other: Column, match: Column) -> Column:
        is_nested = other["passage"].contains(match["passage"]) | match[
            "passage"
        ].contains(other["passage"])
        ends = (span["first"] - span["minus_length"] for span in (other, match))
        overlaps = greatest(other["first"], match["first"]) < least(*ends)
        is_stronger = (other["minus_dice"] < match["minus_dice"]) & (
            other["minus_shared"] <= match["minus_shared"]
        )
        return is_stronger & (overlaps | is_nested)

    def format_match(match: Column) -> Column:
        dice = (-match["minus_dice"]).alias("dice")
        return struct(
            match["license"].alias("license"), dice, match["passage"].alias("passage")
        )

    return transform(
        F.filter(
            matches,
            lambda match: ~exists(matches, lambda other: supersedes(other, match)),
        ),
        format_match,
    )
