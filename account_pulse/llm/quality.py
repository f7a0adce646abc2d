"""Text quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) on document features.

Good text forms one compact cluster in feature space, while low-quality text deviates in many directions, so
each class has its own covariance and the decision boundary curves around the good class. Tasks aggregate the
examples into a count, a sum and a sum of outer products per class. The covariances are shrunk and
factorised once, and each document is scored by the difference of its two log-densities.
"""

from __future__ import annotations

import math
import operator
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame

from account_pulse.llm.tasks import map_partitions, apply_text_udf

FEATURE_NAMES = (
    "words",
    "word_length",
    "symbols",
    "digits",
    "capitals",
    "sentence_marks",
    "short_words",
    "words_without_letters",
    "words_ending_in_symbols",
    "stuttered_words",
    "repeated_words",
    "repeated_lines",
)

_SPACE, _LETTER, _CAPITAL, _DIGIT, _MARK, _SYMBOL = range(6)
# Punctuation used in ordinary prose; all other punctuation counts as a symbol.
_SENTENCE_PUNCTUATION = ".,;:!?'\"()-¡¿«»‘’“”„–—…、。，！？"


@dataclass(frozen=True)
class Shrinkage:
    """Weights for shrinking a class covariance towards the ``pooled`` covariance, then a diagonal one (``sphere``).

    The diagonal target holds each feature's overall variance. A class with few examples is shrunk
    further, as if it had one extra example per feature with the pooled covariance.
    """

    pooled: float = 0.5
    sphere: float = 0.01


@cache
def _build_char_class_table() -> np.ndarray:
    """Build the character class lookup for Unicode planes 0 and 1. The last entry maps all higher planes to letters."""

    def classify_char(char: str) -> int:
        category = unicodedata.category(char)
        if category[0] in "LM":
            return _CAPITAL if category == "Lu" else _LETTER
        if category[0] == "N":
            return _DIGIT
        return (
            _SPACE
            if char.isspace()
            else _MARK if char in _SENTENCE_PUNCTUATION else _SYMBOL
        )

    return np.array([*map(classify_char, map(chr, range(0x20000))), _LETTER], np.uint8)


def extract_document_features(text: str) -> np.ndarray | None:
    """Return the feature vector in ``FEATURE_NAMES`` order, or None if the text has no words.

    Sizes get a log transform and ratios an arcsine square root transform, making both approximately normal.
    """
    words = text.split()
    if not words:
        return None
    classes = _build_char_class_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    starts, ends = (
        np.flatnonzero(np.diff(classes != _SPACE, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    class_counts = np.bincount(classes, minlength=_SYMBOL + 1)
    non_space_count = len(classes) - class_counts[_SPACE]
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    word_feature_counts = [
        np.count_nonzero(ends - starts <= 3),
        np.count_nonzero(
            ~np.logical_or.reduceat(
                (classes == _LETTER) | (classes == _CAPITAL) | (classes == _DIGIT),
                starts,
            )
        ),
        np.count_nonzero(classes[ends - 1] == _SYMBOL),
        sum(map(operator.eq, words, words[1:])),
        len(words) - len(set(words)),
    ]
    ratios = [
        *class_counts[[_SYMBOL, _DIGIT, _CAPITAL, _MARK]] / non_space_count,
        *np.divide(word_feature_counts, len(words)),
        1 - len(set(lines)) / len(lines),
    ]
    return np.array(
        [
            math.log(len(words)),
            math.log(non_space_count / len(words)),
            *np.arcsin(np.sqrt(ratios)),
        ]
    )


@dataclass(frozen=True)
class ClassDensity:
    """A weighted normal density. ``whitening`` is the inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> ClassDensity:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            math.log(prior) - np.log(factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> float:
        whitened = self.whitening @ (features - self.mean)
        return self.log_weight - whitened @ whitened / 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Falls back to ``prior_log_odds`` when the (bad, good) class ``densities`` are None."""

    densities: tuple[ClassDensity, ClassDensity] | None
    prior_log_odds: float

    def verdict(self, text_col: Column | str = "text") -> Column:
        """Return a struct column of ``score``, the probability that the whole text is good, and its ``log_odds``.

        A null, empty or blank text scores 0, with null log-odds. The result depends only on the text, so
        duplicate rows get identical scores.
        """
        return apply_text_udf(self.judge, "score double, log_odds double", text_col)

    def judge(self, text: str) -> tuple[float, float | None]:
        """Return the score and log-odds for a single text."""
        if (features := extract_document_features(text)) is None:
            return 0.0, None
        log_odds = self.prior_log_odds
        if self.densities:
            bad_log_density, good_log_density = (
                density.log_density(features) for density in self.densities
            )
            log_odds = float(good_log_density - bad_log_density)
        return math.exp(-np.logaddexp(0, -log_odds)), log_odds


def fit_quality(
    examples: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> QualityModel:
    """Fit the classifier on ``text`` and ``label`` (1 for good), as returned by ``build_labelled_examples``.

    Examples without words are ignored. If either class has no examples, every text with words scores the
    smoothed fraction of good examples, which is 0.5 for empty input.
    """
    dim = len(FEATURE_NAMES) + 1

    def accumulate_moments(rows: Iterator[tuple]) -> Iterator[tuple]:
        # With a leading 1, the outer products also hold the count and the sums.
        sums = np.zeros((2, dim, dim))
        for text, label in rows:
            if (features := extract_document_features(text)) is not None:
                augmented = np.append(1.0, features)
                sums[label] += np.outer(augmented, augmented)
        return enumerate(sums.ravel().tolist())

    partial_sums = map_partitions(
        examples.select("text", "label"), accumulate_moments, "cell int, value double"
    )
    sums = np.zeros((2, dim, dim))
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        sums.flat[cell] = value
    return fit_discriminant(sums, shrinkage)


def fit_discriminant(sums: np.ndarray, shrinkage: Shrinkage) -> QualityModel:
    """Fit the model from each class's summed outer products of ``[1, *features]``."""
    counts = sums[:, 0, 0]
    num_features = sums.shape[1] - 1
    prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        return QualityModel(None, prior_log_odds)

    means = sums[:, 0, 1:] / counts[:, None]
    scatters = (
        sums[:, 1:, 1:] - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    )
    pooled_covariance = scatters.sum(axis=0) / counts.sum()
    overall_moments = sums.sum(axis=0) / counts.sum()
    # The variance floor prevents a feature that was constant in training from dominating the score.
    diagonal_target = np.diag(
        np.maximum(overall_moments.diagonal()[1:] - overall_moments[0, 1:] ** 2, 1e-2)
    )

    densities = []
    for count, mean, scatter in zip(counts, means, scatters):
        class_cov_weight = (1 - shrinkage.pooled) * count / (count + num_features)
        covariance = (
            class_cov_weight * scatter / count
            + (1 - class_cov_weight) * pooled_covariance
        )
        covariance = (1 - shrinkage.sphere) * covariance + max(
            shrinkage.sphere, 1e-6
        ) * diagonal_target
        densities.append(ClassDensity.of(mean, covariance, count / counts.sum()))
    return QualityModel(tuple(densities), prior_log_odds)
