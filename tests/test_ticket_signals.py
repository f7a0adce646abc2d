"""Tests for ticket signal detection on unseen text. All tickets defined here are synthetic."""

import pytest
from pyspark.sql.functions import col, count, count_if

from account_pulse.functions.wording import mark_negated_words
from account_pulse.operators import ticket_model, ticket_text
from account_pulse.queries import signals
from account_pulse.sources.tables import read_source
from tests.helpers import make_df, collect_rows
from tests.ticket_sentences import HOLDOUT_SET, DEV_SET

SIGNAL_PREDICATES = {
    "negative": "sentiment = 'negative'",
    "positive": "sentiment = 'positive'",
    "urgent": "urgency = 'high'",
    "churn": "churn_language",
    "recurring": "recurring_issue",
}


def extract_signals(spark, texts):
    tickets = ticket_text.with_text_signals(
        make_df(spark, "text string, ticket_text string", [(t, t) for t in set(texts)])
    )
    rows = tickets.selectExpr("text", *SIGNAL_PREDICATES.values()).collect()
    return {
        (text, signal)
        for text, *flags in rows
        for signal, flag in zip(SIGNAL_PREDICATES, flags)
        if flag
    }


def precision_and_recall(predicted, actual):
    return len(predicted & actual) / len(predicted), len(predicted & actual) / len(
        actual
    )


def test_negation_scope_extends_to_end_of_clause(spark):
    expected = {
        "We DON’T want\n to leave, but": " we do not ~want ~to ~leave . but ",
        "It doesnt run and we cannot log-in": " it does not ~run and we can not ~log ~in ",
        "I won't. Not now": " i will not . not ~now ",
        "Another point 至急": " another point 至 急 ",
    }
    texts = make_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(collect_rows(texts.select("text", mark_negated_words(col("text")))))
        == expected
    )


def test_extracts_signals_from_simple_sentences(spark):
    expected = {
        "Please cancel my account.": "churn",
        "We will cancel the subscription next month.": "churn",
        "We do not want to cancel our contract.": "",
        "Can you refund the duplicate invoice?": "",
        "I am not very happy.": "negative",
        "Still not resolved, thanks.": "negative recurring",
        "The site is down and we cannot log in.": "negative urgent",
        "The export doesn't work.": "negative",
        "I signed up today, how do I add a user?": "",
    }
    assert extract_signals(spark, expected) == {
        (text, label) for text, labels in expected.items() for label in labels.split()
    }


@pytest.mark.parametrize(
    "sentences", [DEV_SET, HOLDOUT_SET], ids=["worked on", "held back"]
)
def test_phrase_matching_precision_and_recall_on_labelled_sentences(
    spark, sentences, record_property
):
    actual = {(text, signal) for text, labels in sentences for signal in labels.split()}
    precision, recall = precision_and_recall(
        extract_signals(spark, [text for text, _ in sentences]), actual
    )
    record_property("precision_and_recall", (precision, recall))
    assert precision >= 0.85 and recall >= 0.5


@pytest.mark.parametrize(
    "signal, label",
    [("urgent", "urgent"), ("churn", "churn_threat"), ("recurring", "recurring")],
)
def test_phrase_matching_precision_and_recall_on_holdout_tickets(
    spark, typical_dir, signal, label, record_property
):
    holdout_df = read_source(spark, typical_dir, "labelled_tickets").where(
        col("opened_on") >= signals.TICKET_CUT_OFF
    )
    labelled_rows = collect_rows(
        holdout_df.dropna(subset=["ticket_text", label]), "ticket_text", label
    )
    predicted = {
        text
        for text, name in extract_signals(spark, [text for text, _ in labelled_rows])
        if name == signal
    }
    precision, recall = precision_and_recall(
        predicted, {text for text, has_signal in labelled_rows if has_signal}
    )
    record_property("precision_and_recall", (precision, recall))
    assert precision >= 0.85 and recall >= 0.5


def test_model_backtest_metrics_on_holdout_tickets(spark, typical_dir):
    rows = signals.ticket_signal_backtest(spark, typical_dir).collect()
    for signal in ticket_model.SIGNALS:
        labelled_rows = [
            row for row in rows if row.signal == signal and row.actual is not None
        ]
        precision, recall = precision_and_recall(
            {row.ticket_no for row in labelled_rows if row.predicted},
            {row.ticket_no for row in labelled_rows if row.actual},
        )
        (metrics,) = {row[-3:] for row in rows if row.signal == signal}
        assert metrics == pytest.approx(
            (precision, recall, 2 * precision * recall / (precision + recall))
        )
        assert metrics[-1] >= 0.8
    sentiment_ticket_nos = [
        row.ticket_no
        for row in rows
        if row.predicted and row.signal in ticket_model.SENTIMENTS
    ]
    assert len(sentiment_ticket_nos) == len(set(sentiment_ticket_nos))


def test_model_trains_before_cutoff_and_ignores_case_and_whitespace(spark):
    train_rows = [
        (None, "zorp blee", "negative", True, True),
        ("2025-09-30", "quux blee", "positive", False, True),
    ] * 20
    # The holdout labels contradict the training labels.
    holdout_rows = [
        ("2025-10-01", text, "positive", False)
        for text in ["ZORP \n\t blee"] * 60 + [None, " \n"]
    ]
    tickets = make_df(
        spark,
        "labelled_tickets",
        [(ticket_no, *row) for ticket_no, row in enumerate(train_rows + holdout_rows)],
    )
    backtest_df = ticket_model.backtest(tickets, signals.TICKET_CUT_OFF)
    assert collect_rows(
        backtest_df.groupBy("signal", "precision_rate", "recall_rate").agg(
            count("*"), count_if("predicted")
        )
    ) == [
        ("churn_threat", None, None, 62, 0),
        ("negative", 0, None, 62, 60),
        ("positive", None, 0, 62, 0),
        ("recurring", None, None, 62, 60),
        ("urgent", 0, None, 62, 60),
    ]
