"""Train ticket signal classifiers on labelled tickets and backtest them on later tickets.

Each signal uses a logistic regression over a ticket's unigrams, bigrams and stems, with negated
words treated as separate tokens. Lexicon matches are also features, which helps the model generalize
to wording absent from the training data. Everything runs inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    left,
    lit,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from account_pulse.functions.choices import all_not_null
from account_pulse.functions.exact import ratio
from account_pulse.functions.wording import mark_negated_words, find_phrases
from account_pulse.operators.ticket_text import CUE_KINDS, DEFAULT_LEXICON
from account_pulse.sources.concurrency import for_each_table
from account_pulse.sources.workspace import checkpoint_eagerly

SENTIMENTS = ("negative", "positive")
SIGNALS = (*SENTIMENTS, "urgent", "recurring", "churn_threat")

# Terms are hashed into this many features, so model size is independent of the number of tickets.
NUM_FEATURES = 2**16

# The L2 penalty is relative to the summed loss, so its effect shrinks as the training set grows.
REGULARIZATION_STRENGTH = 1.0

_STEM_LENGTH = 5
_MAX_ITERATIONS = 30


def label_columns() -> dict[str, Column]:
    """Return the ground-truth label column for each signal, null where unlabelled."""
    return {
        signal: col("sentiment") == signal if signal in SENTIMENTS else col(signal)
        for signal in SIGNALS
    }


@dataclass(frozen=True)
class SignalModels:
    """A classifier per signal, or a constant prediction if its training data had fewer than two classes."""

    models: dict[str, LogisticRegressionModel | bool]

    def predict(self, tickets: DataFrame) -> DataFrame:
        """Add ``predicted``, a struct of the five signals predicted from ``ticket_text``.

        All signals are false for null or blank text. If both sentiments are predicted, the higher-scoring one is kept.
        """
        df = _with_features(tickets)
        for signal, model in self.models.items():
            if isinstance(model, bool):
                df = df.withColumn(f"_{signal}", lit(1.0 if model else -1.0))
            else:
                df = (
                    model.transform(df)
                    .withColumn(f"_{signal}", vector_to_array("_raw")[1])
                    .drop("_raw")
                )
        flags = {
            signal: col("_has_text") & (col(f"_{signal}") > 0) for signal in SIGNALS
        }
        flags["negative"] &= col("_negative") >= col("_positive")
        flags["positive"] &= col("_positive") > col("_negative")
        predicted = struct(*(flag.alias(signal) for signal, flag in flags.items()))
        return df.select(*tickets.columns, predicted.alias("predicted"))


def fit(labelled: DataFrame) -> SignalModels:
    """Train a classifier for each signal on the tickets labelled for it."""
    targets = [
        label.cast("double").alias(signal) for signal, label in label_columns().items()
    ]
    examples = checkpoint_eagerly(
        _with_features(labelled)
        .where("_has_text")
        .select("_features", *targets)
        .hint("rebalance")
    )
    label_counts = examples.agg(
        *(array(count(signal), F.sum(signal)).alias(signal) for signal in SIGNALS)
    ).first()

    def fit_signal(signal: str, train_df: DataFrame) -> LogisticRegressionModel | bool:
        num_labelled, num_positive = label_counts[signal]
        if not num_positive or num_positive == num_labelled:
            return bool(num_positive)
        output_cols = {
            "rawPredictionCol": "_raw",
            "probabilityCol": "",
            "predictionCol": "",
        }
        params = {
            "regParam": REGULARIZATION_STRENGTH / num_labelled,
            "standardization": False,
            "maxIter": _MAX_ITERATIONS,
        }
        return LogisticRegression(
            featuresCol="_features", labelCol=signal, **output_cols, **params
        ).fit(train_df)

    return SignalModels(
        for_each_table(
            {signal: examples.where(all_not_null(signal)) for signal in SIGNALS},
            fit_signal,
        )
    )


def backtest(labelled: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict each signal for tickets opened on or after ``cutoff_date``, training on all other tickets.

    Each row includes its signal's precision, recall and F1 over the held-out tickets labelled for that signal.
    """
    is_held_out = coalesce(col("opened_on") >= cutoff_date, lit(False))
    signal_structs = [
        struct(
            lit(signal).alias("signal"),
            label.alias("actual"),
            col("predicted")[signal].alias("predicted"),
        )
        for signal, label in label_columns().items()
    ]
    predictions = fit(labelled.where(~is_held_out)).predict(labelled.where(is_held_out))
    results = checkpoint_eagerly(
        predictions.select("ticket_no", inline(array(*signal_structs)))
    )

    true_positives = count_if(col("actual") & col("predicted"))
    actual_positives = count_if("actual")
    predicted_positives = count_if(all_not_null("actual") & col("predicted"))
    metrics = results.groupBy("signal").agg(
        ratio(true_positives, predicted_positives).alias("precision_rate"),
        ratio(true_positives, actual_positives).alias("recall_rate"),
        ratio(2 * true_positives, predicted_positives + actual_positives).alias("f1"),
    )
    # Broadcast the metrics, which have only one row per signal.
    return results.join(broadcast(metrics), "signal").select(
        *results.columns, *metrics.columns[1:]
    )


def _with_features(tickets: DataFrame) -> DataFrame:
    words = col("_words")
    bigrams = transform(
        words, lambda word, index: concat_ws(" ", word, get(words, index + 1))
    )
    stems = transform(
        words, lambda word: concat(left(word, lit(_STEM_LENGTH)), lit("*"))
    )
    matches = {
        kind: find_phrases(col("_marked"), getattr(DEFAULT_LEXICON, kind))
        for kind in CUE_KINDS
    }
    cue_tokens = [
        when(size(phrases) > 0, f"<{kind}>") for kind, phrases in matches.items()
    ]
    terms = (
        tickets.withColumn("_marked", mark_negated_words(col("ticket_text")))
        .withColumns(
            {"_words": split(trim("_marked"), " "), "_has_text": trim("_marked") != ""}
        )
        .withColumn(
            "_terms", concat(words, bigrams, stems, array_compact(array(*cue_tokens)))
        )
    )
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(terms).select(
        *tickets.columns, "_has_text", "_features"
    )
