"""Alerts derived from raw usage: monthly commitment overages and account inactivity."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    xxhash64,
)

from account_pulse.config import Period
from account_pulse.functions import bitsets
from account_pulse.functions.choices import all_not_null
from account_pulse.functions.dates import date_from_index, day_index, month_of
from account_pulse.functions.exact import zero_if_null, sum_or_zero
from account_pulse.functions.scores import is_overage
from account_pulse.operators.joins import (
    ACCOUNT_MONTH,
    fits_broadcast,
    join_aggregates,
    join_facts,
    union_all,
    deduplicate_accounts,
)
from account_pulse.operators.keys import prefilter_by_keys
from account_pulse.operators.ranking import running_total
from account_pulse.operators.usage import CREDITS, filter_usage_to_period
from account_pulse.sources.tables import create_summary_df
from account_pulse.sources.workspace import checkpoint_eagerly

# An account is considered inactive after this many days without usage.
INACTIVITY_DAYS = 30

# An account-month with more new rows than this is skewed, so its running total is computed across several tasks.
MAX_WINDOW_ROWS = 200_000

_COMMITMENT_COL = "committed_monthly_credits"
_COMMITTED_MONTH_KEYS = [*ACCOUNT_MONTH, _COMMITMENT_COL]
_CHANGE_ID_COL = "change_id"
_OPENING_BALANCE_COLUMNS = [_CHANGE_ID_COL, _COMMITMENT_COL, "credits"]
_ALERT_COLUMNS = ("alert_at", "credits_at_alert")

ARRIVAL_SCHEMA = f"account_id string, received_at timestamp_ntz, {CREDITS} decimal(18,2), month_start date"
OVERAGE_STATE_SCHEMA = (
    "account_id string, month_start date, committed_monthly_credits bigint, credits decimal(38,2), "
    "last_received_at timestamp_ntz, alert_at timestamp_ntz, credits_at_alert decimal(38,2)"
)


def create_empty_overage_state(spark: SparkSession) -> DataFrame:
    """Create the initial overage state, before any usage has arrived."""
    return create_summary_df(spark, [], OVERAGE_STATE_SCHEMA)


def select_usage_arrivals(usage: DataFrame, period: Period) -> DataFrame:
    """Filter usage to the period and select the columns needed to update the overage state."""
    month = month_of("usage_date").alias("month_start")
    return filter_usage_to_period(usage, period).select(
        "account_id", "received_at", CREDITS, month
    )


def update_overage_state(
    state: DataFrame,
    arrivals: DataFrame,
    commitments: DataFrame,
    earlier_arrivals: Callable[[], DataFrame],
) -> DataFrame:
    """Return the overage ``state`` rows updated by a new batch from :func:`select_usage_arrivals`.

    The state has one row per committed account-month with usage: cumulative ``credits``,
    ``last_received_at``, and ``alert_at`` and ``credits_at_alert`` once the running total has crossed the
    overage threshold. Rows with the same timestamp are evaluated together and may span batches, so an alert
    is recomputed until a later timestamp makes it final. An account-month that receives an out-of-order
    row is replayed from ``earlier_arrivals``, which is only called in that case.
    """
    deltas = _compute_usage_deltas(state, arrivals, commitments)
    out_of_order_keys = deltas.where(
        col("earliest_arrival") < col("last_received_at")
    ).select(ACCOUNT_MONTH)
    if not out_of_order_keys.isEmpty():
        replayed = join_facts(
            earlier_arrivals(),
            out_of_order_keys,
            "left_semi",
            spread_by="received_at",
            keys=ACCOUNT_MONTH,
        )
        arrivals = arrivals.unionByName(replayed)
        deltas = _compute_usage_deltas(
            state.join(out_of_order_keys, ACCOUNT_MONTH, "left_anti"),
            arrivals,
            commitments,
        )

    # The total excluding new refunds is an upper bound on the running total, so use it to prune candidates.
    is_final = coalesce(col("alert_at") < col("last_received_at"), lit(False))
    upper_bound = zero_if_null("credits") + col("added") - zero_if_null("refunded")
    is_candidate = coalesce(
        ~is_final & is_overage(upper_bound, col(_COMMITMENT_COL)), lit(False)
    )
    candidates = deltas.where(is_candidate)
    with_crossings = join_aggregates(
        candidates, _find_first_overages(arrivals, candidates), [_CHANGE_ID_COL]
    )
    alert = when(is_final, struct(*_ALERT_COLUMNS)).otherwise(col("crossing"))
    return union_all([deltas.where(~is_candidate), with_crossings]).select(
        *_COMMITTED_MONTH_KEYS,
        (zero_if_null("credits") + col("added")).alias("credits"),
        greatest("last_received_at", "latest_arrival").alias("last_received_at"),
        *(alert[name].alias(name) for name in _ALERT_COLUMNS),
    )


def _compute_usage_deltas(
    state: DataFrame, arrivals: DataFrame, commitments: DataFrame
) -> DataFrame:
    """Aggregate arrivals per committed account-month and join them to the current state.

    Each row gets a surrogate key, ``change_id``, which is cheaper to shuffle and sort than account and month.
    """
    # Spark sorts on an eight-byte key prefix where it can. Ids tend to share a prefix, so lead with a hash.
    join_keys = ["_hash", *ACCOUNT_MONTH]
    state, arrivals, commitments = (
        df.withColumn("_hash", xxhash64(*ACCOUNT_MONTH))
        for df in (state, arrivals, commitments)
    )
    arrival_totals = arrivals.groupBy(join_keys).agg(
        sum_or_zero(CREDITS).alias("added"),
        expr(f"sum({CREDITS}) FILTER (WHERE {CREDITS} < 0)").alias("refunded"),
        count("*").alias("arrival_count"),
        F.min("received_at").alias("earliest_arrival"),
        F.max("received_at").alias("latest_arrival"),
    )
    with_commitments = join_aggregates(
        arrival_totals, commitments, join_keys, how="inner"
    )
    deltas = with_commitments.join(state.drop(_COMMITMENT_COL), join_keys, "left").drop(
        "_hash"
    )
    return checkpoint_eagerly(
        deltas.withColumn(_CHANGE_ID_COL, monotonically_increasing_id())
    )


def _find_first_overages(arrivals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the running total's first ``crossing`` of the overage threshold for each candidate account-month."""
    is_skewed = col("arrival_count") > MAX_WINDOW_ROWS
    # The default range frame includes all rows that share the current timestamp.
    cumulative_window = Window.partitionBy(_CHANGE_ID_COL).orderBy("received_at")
    timelines = _build_usage_timelines(arrivals, candidates.where(~is_skewed))
    crossings = _find_threshold_crossings(
        timelines.withColumn("added", F.sum(CREDITS).over(cumulative_window))
    )
    skewed = candidates.where(is_skewed)
    if skewed.isEmpty():
        return crossings
    timestamp_totals = (
        _build_usage_timelines(arrivals, skewed)
        .groupBy(*_OPENING_BALANCE_COLUMNS, "received_at")
        .agg(sum_or_zero(CREDITS).alias(CREDITS))
    )
    cumulative_totals = running_total(
        timestamp_totals,
        "added",
        col(CREDITS),
        ["received_at"],
        within=[_CHANGE_ID_COL],
    )
    return crossings.unionByName(_find_threshold_crossings(cumulative_totals))


def _build_usage_timelines(arrivals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join the arrivals of each candidate account-month to its opening ``credits`` balance."""
    opening_balances = candidates.select(*ACCOUNT_MONTH, *_OPENING_BALANCE_COLUMNS)
    if not fits_broadcast(opening_balances):
        arrivals = prefilter_by_keys(arrivals, opening_balances, ACCOUNT_MONTH)
    new_arrivals = join_facts(
        arrivals, opening_balances, "inner", spread_by="received_at", keys=ACCOUNT_MONTH
    ).drop(*ACCOUNT_MONTH)
    # Re-evaluate the last processed timestamp, even if it receives no new rows.
    with_prior_state = candidates.where(all_not_null("last_received_at"))
    return union_all(
        [
            new_arrivals,
            with_prior_state.select(
                *_OPENING_BALANCE_COLUMNS, col("last_received_at").alias("received_at")
            ),
        ]
    )


def _find_threshold_crossings(timelines: DataFrame) -> DataFrame:
    """Find the first overage in each timeline from :func:`_build_usage_timelines`, given the running total ``added``."""
    first_crossing = struct(
        F.min("received_at").alias("alert_at"),
        min_by("credits", "received_at").alias("credits_at_alert"),
    )
    return (
        timelines.withColumn("credits", zero_if_null("credits") + zero_if_null("added"))
        .where(is_overage(col("credits"), col(_COMMITMENT_COL)))
        .groupBy(_CHANGE_ID_COL)
        .agg(first_crossing.alias("crossing"))
    )


def live_days(usage: DataFrame, period: Period) -> DataFrame:
    """Return a bitset per account of the days in the period on which it used any credits."""
    day_bitset = bitsets.collect(day_index("usage_date", period), period.day_count)
    return (
        filter_usage_to_period(usage, period)
        .where(col(CREDITS) > 0)
        .groupBy("account_id")
        .agg(day_bitset.alias("live_days"))
    )


def silences(
    active_days: DataFrame, period: Period, min_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Return an array per account of the gaps in :func:`live_days` that follow an active day and last at least ``min_days``."""
    long_gaps = F.filter(
        bitsets.find_gaps(col("live_days"), period.day_count, min_days),
        lambda gap: gap["first"] > 0,
    )
    inactive_periods = transform(
        long_gaps,
        lambda gap: struct(
            date_from_index(gap["first"], period).alias("silent_from"),
            date_from_index(gap["last"], period).alias("silent_to"),
            (gap["last"] - gap["first"] + 1).cast("long").alias("silent_days"),
            (gap["last"] < period.day_count - 1).alias("resumed"),
        ),
    )
    return active_days.select("account_id", inactive_periods.alias("silences"))


def find_inactive_accounts(
    usage: DataFrame,
    accounts: DataFrame,
    since: date,
    as_of: date,
    min_days: int = INACTIVITY_DAYS,
) -> DataFrame:
    """Find the ``accounts`` that used credits on or after ``since``, but not in the ``min_days`` up to ``as_of``."""
    return (
        usage.where(
            all_not_null("account_id")
            & col("usage_date").between(since, as_of)
            & (col(CREDITS) > 0)
        )
        .groupBy("account_id")
        .agg(F.max("usage_date").alias("last_live_date"))
        .withColumn("silent_days", datediff(lit(as_of), "last_live_date").cast("long"))
        .where(col("silent_days") >= min_days)
        .join(deduplicate_accounts(accounts, "rep_id"), "account_id")
        .select("account_id", "rep_id", "last_live_date", "silent_days")
    )
