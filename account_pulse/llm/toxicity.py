"""Toxic passage detection using maximal-scoring segments, with a calibrated toxicity score per document.

Each token is scored by its log-odds of coming from toxic rather than clean text, smoothed by a Dirichlet
prior. One linear scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean text of ``n`` tokens,
the expected number of segments scoring at least ``s`` (the E-value) is about ``K * n * exp(-lambda * s)``
(Karlin and Altschul, 1990). A passage is significant if its E-value is below one, so long documents are
not penalized for chance matches and a toxic paragraph is not diluted by the surrounding text.
A document's evidence is the sum of its passages' surprisals (negative log E-values), which a logistic
function maps to a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    left,
    lit,
    log,
    size,
    transform,
)
from xxhash import xxh3_64_intdigest

from account_pulse.llm.tasks import (
    Batches,
    map_batches,
    map_partitions,
    splitmix64,
    apply_text_udf,
    split_batches,
)
from account_pulse.sources.workspace import checkpoint_eagerly

VERDICT_SCHEMA = "score double, evidence double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"

STEM_LENGTH = 5

_TOKEN_PATTERN = re.compile(r"\w+")
_CONTEXT_BITS = 64
# Bin width and upper limit of the calibration histogram. Higher evidence is clipped to the last bin.
_BIN, _LAST_BIN = 0.1, 60.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for learning token scores.

    ``prior_count`` is a token's pseudocount in the smaller class. It is scaled up proportionally for the
    larger class, so the prior shrinks every token towards even odds. A token gets its own score,
    regardless of magnitude or sign, if its G statistic is at least ``least_significance``. The remaining
    tokens are grouped by their first ``STEM_LENGTH`` characters and tested in the same way, which
    captures rare word forms. All other tokens share a slightly negative background score.
    """

    prior_count: float = 0.01
    least_significance: float = 15.0

    def prior_rate(self, toxic_total: float, clean_total: float) -> float:
        """Return the smoothing term added to a token's relative frequency in each class."""
        return self.prior_count / min(toxic_total, clean_total)


class Segment(NamedTuple):
    """A token range ``[start, end)`` and the sum of its scores."""

    start: int
    end: int
    score: float


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments in order, using the linear-time Ruzzo-Tompa algorithm."""
    prefix_sums = np.cumsum(scores)
    positive_indices = np.flatnonzero(scores > 0)
    start_sums = np.where(positive_indices > 0, prefix_sums[positive_indices - 1], 0.0)
    # Each entry: start, end, the prefix sums at both ends, and the index of the last entry with a lower start sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for start, start_sum, end_sum in zip(
        positive_indices.tolist(),
        start_sums.tolist(),
        prefix_sums[positive_indices].tolist(),
    ):
        end, predecessor = start + 1, len(stack) - 1
        while True:
            while predecessor >= 0 and stack[predecessor][2] >= start_sum:
                predecessor = stack[predecessor][4]
            if predecessor < 0 or stack[predecessor][3] >= end_sum:
                break
            start, _, start_sum, _, next_predecessor = stack[predecessor]
            del stack[predecessor:]
            predecessor = next_predecessor
        stack.append((start, end, start_sum, end_sum, predecessor))
    return [
        Segment(start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in stack
    ]


@dataclass(frozen=True)
class TokenScores:
    """Log-odds by case-folded token, falling back to its stem and then to the negative ``background`` score."""

    log_odds: dict[str, float]
    stem_log_odds: dict[str, float]
    background: float

    def scan(self, text: str) -> tuple[int, list[Segment]]:
        """Return the token count and maximal-scoring segments of a text."""
        tokens = list(_tokenize(text))
        fallbacks = repeat(self.background)
        if self.stem_log_odds:
            fallbacks = map(
                self.stem_log_odds.get,
                map(itemgetter(slice(STEM_LENGTH)), tokens),
                fallbacks,
            )
        scores = np.fromiter(map(self.log_odds.get, tokens, fallbacks), float)
        return len(scores), find_maximal_segments(scores)


@dataclass(frozen=True)
class KarlinAltschulParams:
    """Karlin-Altschul parameters for clean text: ``decay`` is lambda and ``rate`` is K."""

    decay: float = 1.0
    rate: float = 1.0

    def surprise(self, score: float, num_tokens: int) -> float:
        """Return the surprisal (negative log E-value) of a segment score in clean text of this length."""
        return self.decay * score - math.log(max(self.rate * num_tokens, 1.0))

    def evidence(self, segments: Iterable[Segment], num_tokens: int) -> float:
        """Return the total surprisal of the significant segments."""
        return math.fsum(
            max(self.surprise(segment.score, num_tokens), 0.0) for segment in segments
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. The odds that a text is toxic are ``exp(intercept) * (1 + evidence) ** slope``."""

    tokens: TokenScores
    law: KarlinAltschulParams
    intercept: float
    slope: float

    def verdict(self, text_col: Column | str = "text") -> Column:
        """Score each full text, returning a struct of ``score`` (0 to 1), ``evidence`` and significant ``passages``.

        Each passage has zero-based code-point offsets ``start`` and ``end`` (exclusive), its ``log_odds``
        and the ``p_value`` of a passage scoring at least as high in clean text. Null or empty text gets no
        passages and the minimum score. The result depends only on the text, so duplicate rows score the same.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return apply_text_udf(
            lambda text: broadcast_model.value.judge(text), VERDICT_SCHEMA, text_col
        )

    def judge(self, text: str) -> tuple[float, float, list[tuple]]:
        """Return the score, evidence and significant passages for a single text."""
        num_tokens, segments = self.tokens.scan(text)
        surprisals = [
            (segment, self.law.surprise(segment.score, num_tokens))
            for segment in segments
        ]
        significant = [
            (segment, surprisal) for segment, surprisal in surprisals if surprisal > 0
        ]
        spans = (
            [match.span() for match in _TOKEN_PATTERN.finditer(text)]
            if significant
            else []
        )
        passages = [
            (
                spans[start][0],
                spans[end - 1][1],
                score,
                -math.expm1(-math.exp(-surprisal)),
            )
            for (start, end, score), surprisal in significant
        ]
        evidence = self.law.evidence(segments, num_tokens)
        return (
            float(_logistic(self.intercept + self.slope * math.log1p(evidence))),
            evidence,
            passages,
        )


def fit_toxicity(
    examples_df: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``text`` and ``label`` (1 for toxic), as returned by ``build_labelled_examples``.

    Calibration uses leave-one-out counts, so each example is scored as if it were an unseen document.
    If either class is missing or no token is informative, the model always predicts the smoothed
    fraction of toxic examples, which is below 0.5 if there are none.
    """
    counts_df = checkpoint_eagerly(_count_tokens(examples_df))
    totals = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    features = (
        _select_informative_tokens(counts_df, *totals, config)
        if all(totals)
        else pd.DataFrame()
    )
    if features.empty:
        num_toxic, num_clean = examples_df.agg(
            count_if(col("label") == 1), count_if(col("label") == 0)
        ).first()
        return ToxicityModel(
            TokenScores({}, {}, -1.0),
            KarlinAltschulParams(),
            math.log((num_toxic + 0.5) / (num_clean + 1)),
            0.0,
        )

    def compute_scores(
        held_out_toxic: int, held_out_clean: int
    ) -> tuple[TokenScores, np.ndarray]:
        p_toxic = np.maximum(features["toxic"].to_numpy() - held_out_toxic, 0) / totals[
            0
        ] + config.prior_rate(*totals)
        p_clean = np.maximum(features["clean"].to_numpy() - held_out_clean, 0) / totals[
            1
        ] + config.prior_rate(*totals)
        background = math.log(
            max(1 - p_toxic.sum(), 1e-3) / max(1 - p_clean.sum(), 1e-2)
        )
        log_odds = pd.Series(np.log(p_toxic / p_clean), features["token"])
        is_stem = features["is_stem"].to_numpy()
        return (
            TokenScores(
                log_odds[~is_stem].to_dict(),
                log_odds[is_stem].to_dict(),
                min(background, -1e-4),
            ),
            p_clean,
        )

    token_scores, clean_rates = compute_scores(0, 0)
    leave_one_out_scores = examples_df.sparkSession.sparkContext.broadcast(
        [compute_scores(0, 1)[0], compute_scores(1, 0)[0]]
    )

    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, label in rows:
            num_tokens, segments = leave_one_out_scores.value[label].scan(text)
            yield label, num_tokens, [segment.score for segment in segments]

    schema = "label int, tokens long, segments array<double>"
    scored_df = checkpoint_eagerly(
        map_partitions(examples_df.select("text", "label"), score_partition, schema)
    )
    null_model = _fit_karlin_altschul(
        scored_df.where("label = 0"), token_scores, clean_rates
    )
    return ToxicityModel(
        token_scores, null_model, *_fit_platt_scaling(scored_df, null_model)
    )


def _tokenize(text: str) -> Iterator[str]:
    return map(str.casefold, _TOKEN_PATTERN.findall(text))


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _count_tokens(examples_df: DataFrame) -> DataFrame:
    """Compute each token's document frequency in the ``toxic`` and ``clean`` classes.

    To stop duplicates of one toxic page from making all its words look toxic, a token's toxic count is
    capped at its number of distinct (previous, next) token contexts in that class, estimated with a 64-bit mask.
    """

    def count_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            doc_tokens = [list(_tokenize(text)) for text in batch["text"].to_pylist()]
            encoded = (
                pa.array(doc_tokens, pa.list_(pa.string()))
                .flatten()
                .dictionary_encode()
            )
            token_ids, vocab_size = encoded.indices.to_numpy().astype(np.int64), len(
                encoded.dictionary
            )
            if not vocab_size:
                continue
            doc_indices = np.repeat(
                np.arange(len(doc_tokens)), list(map(len, doc_tokens))
            )
            is_toxic = batch["label"].to_numpy() == 1
            pair_docs, pair_tokens = np.divmod(
                pd.unique(doc_indices * vocab_size + token_ids), vocab_size
            )
            toxic_counts, clean_counts = (
                np.bincount(
                    pair_tokens[is_toxic[pair_docs] == label], minlength=vocab_size
                )
                for label in (True, False)
            )

            context_masks = np.zeros(vocab_size, np.uint64)
            for i in np.flatnonzero(is_toxic):
                hashes = np.fromiter(
                    map(xxh3_64_intdigest, map(str.encode, ["", *doc_tokens[i], ""])),
                    np.uint64,
                )
                bits = np.uint64(1) << (
                    splitmix64(splitmix64(hashes[:-2]) + hashes[2:])
                    % np.uint64(_CONTEXT_BITS)
                )
                np.bitwise_or.at(
                    context_masks,
                    token_ids[slice(*np.searchsorted(doc_indices, [i, i + 1]))],
                    bits,
                )
            columns = [
                encoded.dictionary,
                toxic_counts,
                clean_counts,
                context_masks.view(np.int64),
            ]
            yield pa.record_batch(columns, ["token", "toxic", "clean", "contexts"])

    schema = "token string, toxic long, clean long, contexts long"
    partial_counts_df = map_batches(
        examples_df.select("text", "label"), count_batches, schema
    )
    # A saturated mask gives a null estimate, so no cap is applied.
    distinct_contexts = -_CONTEXT_BITS * log(
        1 - bit_count(bit_or("contexts")) / _CONTEXT_BITS
    )
    capped_toxic_count = least(F.sum("toxic"), F.round(distinct_contexts))
    return partial_counts_df.groupBy("token").agg(
        capped_toxic_count.alias("toxic"), F.sum("clean").cast("double").alias("clean")
    )


def _select_informative_tokens(
    counts_df: DataFrame,
    toxic_total: float,
    clean_total: float,
    config: ToxicityTrainingConfig,
) -> pd.DataFrame:
    """Collect the counts of the tokens and stems that pass the G-test, with tokens first."""

    def compute_deviance(class_col: str, class_total: float) -> Column:
        expected = (
            (col("toxic") + col("clean")) * class_total / (toxic_total + clean_total)
        )
        return coalesce(2 * col(class_col) * log(col(class_col) / expected), lit(0.0))

    g_statistic = compute_deviance("toxic", toxic_total) + compute_deviance(
        "clean", clean_total
    )
    is_significant = g_statistic >= config.least_significance
    stems_df = (
        counts_df.where(~is_significant)
        .groupBy(left("token", lit(STEM_LENGTH)))
        .sum("toxic", "clean")
    )
    candidates_df = counts_df.withColumn("is_stem", lit(False)).union(
        stems_df.withColumn("is_stem", lit(True))
    )
    return (
        candidates_df.where(is_significant)
        .toArrow()
        .sort_by([("is_stem", "ascending"), ("token", "ascending")])
        .to_pandas()
    )


def _fit_karlin_altschul(
    clean_df: DataFrame, token_scores: TokenScores, clean_rates: np.ndarray
) -> KarlinAltschulParams:
    """Solve ``E[exp(lambda * score)] = 1`` over clean tokens for lambda, then fit K to the clean segment counts."""
    scores = np.array(
        [
            *token_scores.log_odds.values(),
            *token_scores.stem_log_odds.values(),
            token_scores.background,
        ]
    )
    rates = np.append(clean_rates, max(1 - clean_rates.sum(), 0.0))
    low, high = 0.1, 10.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (low, mid) if rates @ np.exp(mid * scores) > 1 else (mid, high)

    threshold = float(np.median(scores[scores > 0])) if (scores > 0).any() else 0.0
    num_above_threshold = size(
        F.filter("segments", lambda score: score >= threshold - 1e-6)
    )
    num_segments, num_tokens = clean_df.agg(
        F.sum(num_above_threshold), F.sum("tokens")
    ).first()
    return KarlinAltschulParams(
        low, (num_segments + 0.5) * math.exp(low * threshold) / num_tokens
    )


def _fit_platt_scaling(
    scored_df: DataFrame, null_model: KarlinAltschulParams
) -> tuple[float, float]:
    """Fit Platt scaling on ``log(1 + evidence)`` over a histogram of the examples, returning (intercept, slope)."""
    length_penalty = log(greatest(col("tokens") * null_model.rate, lit(1.0)))
    surprisals = transform(
        "segments",
        lambda score: greatest(score * null_model.decay - length_penalty, lit(0.0)),
    )
    evidence = aggregate(surprisals, lit(0.0), lambda acc, surprisal: acc + surprisal)
    histogram = (
        scored_df.groupBy(F.round(least(evidence, lit(_LAST_BIN)) / _BIN).alias("bin"))
        .agg(F.sum("label"), F.sum(1 - col("label")))
        .collect()
    )
    bins, toxic_counts, clean_counts = np.array(sorted(histogram), float).T
    targets = toxic_counts * (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + 2
    ) + clean_counts / (clean_counts.sum() + 2)
    features = np.column_stack([np.ones(len(bins)), np.log1p(bins * _BIN)])
    weights = np.zeros(2)
    for _ in range(200):
        probs = _logistic(features @ weights)
        hessian = (
            features.T * (toxic_counts + clean_counts) * probs * (1 - probs)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (targets - (toxic_counts + clean_counts) * probs)
        )
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)
