"""Test the quality classifier against the Gaussian discriminant formula and on synthetic held-out texts."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from account_pulse.llm.quality import (
    FEATURE_NAMES,
    Shrinkage,
    fit_discriminant,
    extract_document_features,
    fit_quality,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    make_documents_df,
    junk,
    make_labelled_df,
    prose,
)


def make_labelled_examples(seed, count):
    rng = Random(seed)
    return [
        ((prose if n % 5 else junk)(rng, rng.randint(30, 300)), int(n % 5 > 0))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        make_labelled_df(spark, [*make_labelled_examples(1, 500), ("", 1)])
    )


@settings(deadline=None)
@given(st.text())
def test_features_are_finite_for_non_blank_text(text):
    features = extract_document_features(text)
    assert (
        np.isfinite(features).all() and len(features) == len(FEATURE_NAMES)
        if text.split()
        else features is None
    )


def test_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURE_NAMES,
            extract_document_features("Go go go, 42 | x#\nGo go go, 42 | x#"),
        )
    )
    assert (
        np.exp(features.pop("words")),
        np.exp(features.pop("word_length")),
    ) == pytest.approx((12, 2))
    assert {
        name: np.sin(value) ** 2 for name, value in features.items()
    } == pytest.approx(
        {
            "symbols": 2 / 12,
            "digits": 2 / 12,
            "capitals": 1 / 12,
            "sentence_marks": 1 / 12,
            "short_words": 1,
            "words_without_letters": 1 / 6,
            "words_ending_in_symbols": 2 / 6,
            "stuttered_words": 0,
            "repeated_words": 1 / 2,
            "repeated_lines": 1 / 2,
        }
    )


def test_densities_match_sample_gaussians_without_shrinkage():
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size=(200_000, 3)) @ rng.normal(size=(3, 3)) + shift
        for shift in (0, 2)
    ]
    design_matrices = [
        np.column_stack([np.ones(len(points)), points]) for points in class_samples
    ]
    discriminant = fit_discriminant(
        np.array([matrix.T @ matrix for matrix in design_matrices]), Shrinkage(0, 0)
    )
    for points, density in zip(class_samples, discriminant.densities):
        offset = points[0] - points.mean(axis=0)
        covariance = np.cov(points.T)
        expected = (
            np.log(0.5)
            - (
                np.linalg.slogdet(covariance)[1]
                + offset @ np.linalg.solve(covariance, offset)
            )
            / 2
        )
        assert density.log_density(points[0]) == pytest.approx(expected, abs=0.01)


def test_classifies_held_out_texts_accurately(spark, model):
    texts, labels = zip(*make_labelled_examples(2, 400))
    scores = np.array(evaluate_column(spark, model.verdict()["score"], texts))
    assert ((scores >= 0.5) == labels).mean() >= 0.99


def test_scores_edge_case_and_very_long_texts(spark, model):
    rng = Random(3)
    texts = [
        prose(rng, 200_000),
        prose(rng, 2000) + " | menu" * 50_000,
        *EDGE_CASE_TEXTS,
    ]
    scores = evaluate_column(spark, model.verdict()["score"], texts * 2)
    assert scores[: len(texts)] == scores[len(texts) :] and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] > 0.5 > scores[1] and scores[2:5] == [0, 0, 0]
    assert make_documents_df(spark, []).select(model.verdict()).collect() == []


def test_fit_is_independent_of_partitioning(spark, model):
    refitted = fit_quality(
        make_labelled_df(spark, make_labelled_examples(1, 500)[::-1]).repartition(3)
    )
    assert refitted.judge("Some words, then more.")[1] == pytest.approx(
        model.judge("Some words, then more.")[1]
    )


def test_fit_handles_empty_and_small_training_sets(spark):
    assert fit_quality(make_labelled_df(spark, [])).judge("words") == (0.5, 0)
    assert fit_quality(make_labelled_df(spark, [("good words", 1)])).judge("###")[
        0
    ] == pytest.approx(2 / 3)
    fitted = fit_quality(
        make_labelled_df(
            spark,
            [("Good plain words.", 1), ("Good plain words.", 1), ("## | ## | ##", 0)],
        )
    )
    assert fitted.judge("More plain words.")[0] > 0.5 > fitted.judge("$$ | $$ | $$")[0]
