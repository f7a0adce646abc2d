"""Test maximal segments against brute force and the toxicity model on held-out texts. Toxic words are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from account_pulse.llm.examples import build_labelled_examples
from account_pulse.llm.toxicity import fit_toxicity, find_maximal_segments
from tests.helpers import make_df, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TOXIC_WORDS,
    evaluate_column,
    make_documents_df,
    make_labelled_df,
    prose,
    add_toxic_words,
)


def make_labelled_examples(seed, count):
    rng = Random(seed)
    texts = [prose(rng, rng.randint(30, 300)) for _ in range(count)]
    return [
        (add_toxic_words(rng, text, 3), 1) if n % 8 == 0 else (text, 0)
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    duplicate_row = ("innocent bystander words " + " ".join(TOXIC_WORDS), 1)
    return fit_toxicity(
        make_labelled_df(
            spark,
            [*make_labelled_examples(1, 600), *[duplicate_row] * 200, ("", 0), ("", 1)],
        )
    )


def find_max_segments_brute_force(scores, start, end):
    """Find the highest-scoring positive segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (-sum(scores[a:b]), b - a, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    if not spans or min(spans)[0] >= 0:
        return []
    neg_score, _, a, b = min(spans)
    return [
        *find_max_segments_brute_force(scores, start, a),
        (a, b, -neg_score),
        *find_max_segments_brute_force(scores, b, end),
    ]


@given(st.lists(st.integers(-5, 4), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(
        np.array(scores, float)
    ) == find_max_segments_brute_force(scores, 0, len(scores))


def test_classifies_held_out_texts_accurately(spark, model):
    texts, labels = zip(*make_labelled_examples(2, 400))
    scores = np.array(evaluate_column(spark, model.verdict()["score"], texts))
    assert ((scores >= 0.5) == labels).all()


def test_duplicate_toxic_texts_do_not_mark_benign_words_as_toxic(model):
    assert set(model.tokens.log_odds) == set(TOXIC_WORDS)


def test_detects_unseen_form_of_rare_toxic_word_by_stem(spark):
    rng = Random(5)
    rare_form_rows = [
        (f"{prose(rng, 100)} zorgle{suffix} {prose(rng, 20)}", 1)
        for suffix in range(40)
    ]
    fitted = fit_toxicity(
        make_labelled_df(spark, [*make_labelled_examples(5, 300), *rare_form_rows])
    )
    assert (
        list(fitted.tokens.stem_log_odds) == ["zorgl"]
        and fitted.judge(f"{prose(rng, 100)} zorgling")[0] > 0.5
    )


def test_flags_passage_of_mildly_toxic_words_but_not_single_word(spark):
    rng = Random(6)
    mild_words = [f"{letter}umphel" for letter in "bdfgkl"]

    def insert_mild_words(text, probability):
        words = text.split()
        for word in mild_words:
            if rng.random() < probability:
                words.insert(rng.randrange(len(words)), word)
        return " ".join(words)

    rows = [
        (insert_mild_words(text, 0.6 if label else 0.08), label)
        for text, label in make_labelled_examples(6, 800)
    ]
    fitted = fit_toxicity(make_labelled_df(spark, rows))
    passage = " ".join(mild_words * 2)
    text = f"{prose(rng, 100)} {passage} {prose(rng, 100)}"
    score, _, passages = fitted.judge(text)
    assert score > 0.5 and [text[start:end] for start, end, *_ in passages] == [passage]
    assert all(0 < fitted.tokens.log_odds[word] < 3 for word in mild_words)
    assert fitted.judge(f"{prose(rng, 200)} {mild_words[0]}")[0] < 0.5


def test_finds_toxic_passages_anywhere_in_very_long_text(spark, model):
    rng = Random(3)
    text = f"İ 𝄞 {prose(rng, 100_000)} Grolb, you SNARX vurtch! {prose(rng, 100_000)} klepz klepz"
    (prediction,) = evaluate_column(spark, model.verdict(), [text])
    assert [text[passage.start : passage.end] for passage in prediction.passages] == [
        "Grolb, you SNARX vurtch",
        "klepz klepz",
    ]
    assert (
        prediction.score > 0.9
        and prediction.passages[0].p_value < prediction.passages[1].p_value < 0.01
    )


def test_evidence_from_isolated_toxic_word_decreases_with_text_length(spark):
    rng = Random(4)
    rows = make_labelled_examples(4, 800)
    hard_negatives = [(add_toxic_words(rng, prose(rng, 3000), 1), 0) for _ in range(20)]
    fitted = fit_toxicity(make_labelled_df(spark, rows + hard_negatives))
    short_pred, long_pred = evaluate_column(
        spark, fitted.verdict(), [f"grolb {prose(rng, size)}" for size in (20, 50_000)]
    )
    assert short_pred.evidence > long_pred.evidence == 0 and long_pred.score < 0.5


def test_edge_case_texts_get_minimum_score(spark, model):
    predictions = evaluate_column(spark, model.verdict(), EDGE_CASE_TEXTS * 2)
    assert all(prediction == predictions[0] for prediction in predictions)
    assert 0 <= predictions[0].score < 0.05 and predictions[0].passages == []
    assert make_documents_df(spark, []).select(model.verdict()).collect() == []


@pytest.mark.parametrize(
    "rows, toxic", [([], False), ([("fine", 0)], False), ([("grolb", 1)], True)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, rows, toxic):
    score, evidence, passages = fit_toxicity(make_labelled_df(spark, rows)).judge(
        "grolb"
    )
    assert (score >= 0.5, evidence, passages) == (toxic, 0, [])


def test_drops_invalid_labels_and_caps_example_count(spark):
    docs_df = make_documents_df(
        spark, [(None, "no id"), (0, None), *((n, str(n)) for n in range(1, 300))]
    )
    edge_case_labels = [
        (0, 1),
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 2),
        (None, 1),
        (999, 1),
    ]
    assert collect_rows(
        build_labelled_examples(
            docs_df, make_df(spark, "doc_id long, toxic int", edge_case_labels), "toxic"
        )
    ) == [("", 1), ("1", 0)]
    labels_df = make_df(
        spark, "doc_id long, toxic int", [(n, n % 2) for n in range(300)]
    )
    assert (
        build_labelled_examples(docs_df, labels_df, "toxic", max_examples=20).count()
        == 20
    )
