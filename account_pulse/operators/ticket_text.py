"""Detect sentiment, urgency and churn language in support tickets, and adjust stability scores.

Detection is lexicon-based, so a rep can trace every signal back to the matched phrases.
A negation suppresses phrases in the rest of its clause. Matching runs on the full text inside the JVM.
When labelled tickets are available, ``ticket_model`` learns the same signals and is more accurate.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_replace,
    replace,
    size,
    transform,
)

from account_pulse.config import Period
from account_pulse.functions.choices import first_match, map_values
from account_pulse.functions.exact import zero_if_null, ratio, fill_nulls_with_zero
from account_pulse.functions.wording import mark_negated_words, find_phrases
from account_pulse.operators.joins import ACCOUNT_MONTH, join_aggregates
from account_pulse.operators.signals import (
    PRIORITY_WEIGHTS,
    TICKET_BASELINE,
    load_score,
    months_open,
    open_at_month_end,
)


@dataclass(frozen=True)
class Lexicon:
    """Phrase patterns for each signal in English, German, Spanish, French and Japanese.

    See :func:`account_pulse.functions.wording.find_phrases` for the pattern syntax.
    """

    negative: str = (
        "fail*|error*|bug|bugs|buggy|broken|crash*|outage*|stopped|stuck|hangs|freez*|frozen|timeout*|slow*|stale, "
        "drops|dropped|dropping|corrupt*|wrong|incorrect|blocks|blocked|blocking|unusable|unavailable|unreachable, "
        "times|timed|timing out, data loss, is|are|was|were|went|been|still down, locked out, "
        "unhappy|unacceptable|frustrat*|disappoint*|dissatisf*|annoy*|angry|furious|upset|ridiculous|nightmare, "
        "terrible|awful|horrible|useless|poor|worst|unreliable|unhelpful, fed up, tired|sick of, waste of, "
        "thanks for nothing, ~work*|run|runs|load*|respond*|connect*|resolved|fixed|solved, ~log|sign ~in, "
        "~happy|satisfied|pleased|impressed|acceptable|helpful|good, expected ... better|more, "
        "störung*|fehler|ausfall|enttäusch*|unzufrieden|inakzeptabel|ärgerlich, "
        "inaceptable|decepcion*|descontent*|falla*, inacceptable|déçu*|mécontent*|panne, 障害|エラー|不満|失望|残念"
    )
    positive: str = (
        "thanks|appreciat*|grateful|helpful|happy|pleased|satisfied|delighted|impressed|love|kudos, thank you, "
        "great|excellent|fantastic|wonderful|brilliant|awesome|amazing|outstanding|perfect*|resolved|solved, "
        "quick help, works again|well, well done, good job|work, really like, enjoy*, ~bad|complaints|happier, "
        "danke|zufrieden|hervorragend, vielen dank, gracias|excelente|contento*, merci|ravi*|satisfait*, ありがとう|満足|感謝"
    )
    urgent: str = (
        "urgent*|asap|immediate*|emergency|blocks|blocked|blocking|blocker|showstopper|escalat*|hurry|standstill, "
        "right away|now, at once, as soon as possible, top|high|highest priority, is|business|time critical, "
        "critical issue|problem|incident|outage|bug, call|respond|reply|answer|fix*|resolve*|need* ... today|tonight, "
        "is|are|went|still down, locked out, can not ~wait|work|operate, ~log|sign ~in, "
        "total|complete|full|major outage, halted, work has stopped, losing money|orders|sales|revenue|customers, "
        "within the|an hour, none|nobody ... can work|log, ~can ~work|access, deadline is ... today|tonight|hour*, "
        "dringend*|sofort|notfall, größere störung, inmediat*|emergencia|urgence|immédiat*, 至急|緊急"
    )
    relaxed: str = (
        "no ~hurry|rush, ~urgent|emergency|critical|dringend|urgente, low priority, workaround, at your convenience, "
        "when|whenever you have|get ... time|chance|moment, can wait, keine ~eile, sin ~prisa, 急ぎません"
    )
    churn: str = (
        "cancel*|terminat*|end|ending|close|closing|discontinu*|drop|dropping my|our|the|this "
        "account|contract|subscription|agreement|plan|license|licence|membership, "
        "other|another|alternative|different supplier*|vendor*|provider*, competitor*|competition, "
        "switch*|mov*|migrat*|go|going|look*|take|taking ... away|elsewhere, ~renew|renewing, notice period, "
        "evaluat*|consider*|explor*|look* ... alternatives, we will|may|might|shall leave|cancel|quit, "
        "consider*|thinking ... leaving|cancel*, we are|re leaving, or we leave|quit|cancel, walk* away, "
        "lose|losing us, replac* you, rival*, renewal is ... risk|doubt|question, unlikely|doubt* ... renew, ~justify, "
        "cambiar de proveedor, changer de fournisseur, anbieter wechseln, "
        "kündig*, andere* anbieter, cancelar ... contrato|suscripción, otro* proveedor*, "
        "résili*, autre* fournisseur*, 解約"
    )
    recurring: str = (
        "second|third|fourth|fifth time, yet|once again, fail*|broke*|crash*|down|happen*|stopped|occur* again, "
        "keeps|keep happening|failing|crashing|breaking|coming|dropping|timing, repeatedly|reopen*|recurred, "
        "same error|issue|problem|fault, recurring error|issue|problem|fault, over and over, "
        "already|previously reported, reported ... before|already|twice, still failing|broken|happening, "
        "still not ~fixed|resolved|working, ~first ~time, last time, here we go again, kept failing|breaking, "
        "error|issue|problem|fault is|came back, error|issue|problem|fault has returned|come, after each|every, "
        "schon|immer wieder, erneut, otra vez, de nuevo, encore une fois, à|de nouveau, 再発|また同じ"
    )


DEFAULT_LEXICON = Lexicon()
CUE_KINDS = tuple(field.name for field in fields(Lexicon))

# Weight that each signal adds to a ticket's priority weight.
SIGNAL_WEIGHTS = {"urgent_open": 1, "recurring_open": 1, "churn_open": 3}


def with_text_signals(
    tickets: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Replace ``ticket_text`` with the signal columns extracted from it.

    ``sentiment_score`` ranges from -1 to 1; a complaint that ends in thanks is still negative. ``urgency`` is
    high, normal or low. ``churn_language`` and ``recurring_issue`` are flags, and ``evidence`` lists the
    matched phrases.
    """

    def format_cue(cue: Column) -> Column:
        return replace(regexp_replace(cue, "^~", "not "), lit("~"))

    cues = {
        f"_{kind}": find_phrases(col("ticket_text"), getattr(lexicon, kind))
        for kind in CUE_KINDS
    }
    negative, positive, urgent, relaxed, churn, recurring = map(size, cues)
    net_sentiment = positive - negative
    return (
        tickets.withColumn("ticket_text", mark_negated_words(col("ticket_text")))
        .withColumns(cues)
        .withColumns(
            {
                "sentiment_score": zero_if_null(
                    ratio(net_sentiment, positive + negative)
                ),
                "sentiment": first_match(
                    [(net_sentiment > 0, "positive"), (negative > 0, "negative")],
                    "neutral",
                ),
                "urgency": first_match(
                    [(urgent > relaxed, "high"), (relaxed > urgent, "low")], "normal"
                ),
                "churn_language": churn > 0,
                "recurring_issue": recurring > 0,
                "evidence": array_join(
                    transform(array_distinct(concat(*cues)), format_cue), ", "
                ),
            }
        )
        .drop("ticket_text", *cues)
    )


def compute_text_adjusted_stability(
    contracted_months: DataFrame,
    tickets: DataFrame,
    period: Period,
    baseline: int = TICKET_BASELINE,
    lexicon: Lexicon = DEFAULT_LEXICON,
) -> DataFrame:
    """Score stability per contracted month from open ticket priorities, with and without text signals."""
    counts = (
        open_at_month_end(
            with_text_signals(tickets.where(size(months_open(period)) > 0), lexicon),
            period,
        )
        .groupBy(ACCOUNT_MONTH)
        .agg(
            count("*").alias("open_tickets"),
            count_if(col("urgency") == "high").alias("urgent_open"),
            count_if("recurring_issue").alias("recurring_open"),
            count_if("churn_language").alias("churn_open"),
            F.sum(map_values(col("priority"), PRIORITY_WEIGHTS, 0)).alias(
                "weighted_tickets"
            ),
        )
    )
    priority_weight = col("weighted_tickets")
    text_weight = reduce(
        add, (col(signal) * weight for signal, weight in SIGNAL_WEIGHTS.items())
    )
    return (
        join_aggregates(contracted_months, counts)
        .select(
            *ACCOUNT_MONTH, *fill_nulls_with_zero(*counts.drop(*ACCOUNT_MONTH).columns)
        )
        .withColumns(
            {
                "stability_score": load_score(priority_weight, baseline),
                "adjusted_stability_score": load_score(
                    priority_weight + text_weight, baseline
                ),
            }
        )
    )
