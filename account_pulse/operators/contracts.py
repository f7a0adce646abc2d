"""Contract metrics per account: monthly baselines, expansions and coverage spans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from account_pulse.config import Period
from account_pulse.functions import bitsets
from account_pulse.functions.choices import all_not_null
from account_pulse.functions.dates import (
    month_of,
    months_ending_within,
    overlapping_months,
)
from account_pulse.functions.exact import zero_if_null, sum_or_zero
from account_pulse.operators.joins import ACCOUNT_MONTH, join_facts
from account_pulse.operators.ranking import with_row_number

_ARR_COL = "annual_commit_dollars"
_CREDITS_COL = "included_monthly_compute_credits"

# Sort order for contracts within an account, nulls first.
CONTRACT_ORDER = ("start_date", _ARR_COL, "contract_id")


def filter_current_contracts(contracts: DataFrame, period: Period) -> DataFrame:
    """Keep contracts with an account id that end on or after the period start, regardless of start date."""
    return contracts.where(
        all_not_null("account_id") & (col("end_date") >= period.start)
    )


def starts_mid_period(period: Period) -> Column:
    """Return whether a contract starts after the first day of the period."""
    return col("start_date") > period.start


def explode_contract_months(contracts: DataFrame, period: Period) -> DataFrame:
    """Explode each contract into one row per month of the period that it overlaps by at least one day."""
    months = overlapping_months(col("start_date"), col("end_date"), period)
    started_contracts = filter_current_contracts(contracts, period).where(
        col("start_date") <= period.end
    )
    return started_contracts.withColumn("month_start", explode(months))


def baseline_aggregates() -> list[Column]:
    """Return aggregate expressions for concurrent contracts: maximum commitment, minimum ARR and total ARR."""
    return [
        F.max(_CREDITS_COL).alias("committed_monthly_credits"),
        F.min(_ARR_COL).alias("original_arr"),
        sum_or_zero(_ARR_COL).alias("current_arr"),
    ]


def active_contracts(contracts: DataFrame, period: Period) -> DataFrame:
    """Aggregate commitment and ARR per account and month under contract. These are the months that are scored."""
    return (
        explode_contract_months(contracts, period)
        .groupBy(ACCOUNT_MONTH)
        .agg(
            *baseline_aggregates(),
            count("*").alias("contract_count"),
            (count("*") > 1).alias("has_expansion"),
        )
    )


def latest_contract_baseline(contracts: DataFrame, period: Period) -> DataFrame:
    """Compare the latest active contract's commitment with the maximum commitment, per account and month."""
    latest = F.max(struct("start_date", "contract_id", _CREDITS_COL))
    return (
        explode_contract_months(contracts, period)
        .groupBy(ACCOUNT_MONTH)
        .agg(
            latest["contract_id"].alias("contract_id"),
            latest["start_date"].alias("start_date"),
            latest[_CREDITS_COL].alias("latest_commitment"),
            F.max(_CREDITS_COL).alias("largest_commitment"),
            (~latest[_CREDITS_COL].eqNullSafe(F.max(_CREDITS_COL))).alias("differs"),
        )
    )


def daily_commitments(contracts: DataFrame, period: Period) -> DataFrame:
    """Return ``covered_days`` and the sum of their commitments, ``commitment_days``, per account and month.

    Each day is assigned to the active contract with the latest start date, with ties broken by highest id,
    so an older contract resumes when a newer one ends. Contracts with a null commitment are ignored.
    Days are encoded as a bitmask and only the highest-priority contract per mask is kept, so window
    partition size is bounded by the number of possible date ranges in a month.
    """
    first_day = dayofmonth(greatest("start_date", "month_start"))
    last_day = dayofmonth(least("end_date", F.last_day("month_start")))
    newer_window = (
        Window.partitionBy(ACCOUNT_MONTH)
        .orderBy(desc("contract"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assigned_days = bit_count(
        col("days").bitwiseAND(
            bitwise_not(zero_if_null(bit_or("days").over(newer_window)))
        )
    )
    commitment = col("contract")[_CREDITS_COL].cast("decimal(19,0)")
    return (
        explode_contract_months(
            contracts.where(
                all_not_null(_CREDITS_COL) & (col("start_date") <= col("end_date"))
            ),
            period,
        )
        .groupBy(
            *ACCOUNT_MONTH,
            (bitsets.bit_mask(last_day + 1) - bitsets.bit_mask(first_day)).alias(
                "days"
            ),
        )
        .agg(F.max(struct("start_date", "contract_id", _CREDITS_COL)).alias("contract"))
        .withColumn("won", assigned_days)
        .groupBy(ACCOUNT_MONTH)
        .agg(
            F.sum("won").cast("decimal(2,0)").alias("covered_days"),
            F.sum(commitment * col("won"))
            .cast("decimal(21,0)")
            .alias("commitment_days"),
        )
    )


def month_end_arr(contracts: DataFrame, period: Period) -> DataFrame:
    """Return each account's ``arr`` at every month end on which it has an active contract."""
    months = months_ending_within(col("start_date"), date_add("end_date", 1), period)
    valid_contracts = contracts.where(
        all_not_null("account_id", "start_date", "end_date")
    )
    return (
        valid_contracts.withColumn("month_start", explode(months))
        .groupBy(ACCOUNT_MONTH)
        .agg(sum_or_zero(_ARR_COL).alias("arr"))
    )


def get_arr_on_date(contracts: DataFrame, as_of_date: date) -> DataFrame:
    """Return the ``arr`` of each account with an active contract on ``as_of_date``."""
    active = contracts.where(
        (col("start_date") <= as_of_date) & (col("end_date") >= as_of_date)
    )
    return active.groupBy("account_id").agg(sum_or_zero(_ARR_COL).alias("arr"))


def contract_date_aggregates() -> list[Column]:
    """Return aggregate expressions for the earliest start date and latest end date."""
    return [
        F.min("start_date").alias("earliest_start"),
        F.max("end_date").alias("latest_end"),
    ]


def get_contract_bounds(contracts: DataFrame, period: Period) -> DataFrame:
    """Return the earliest start and latest end of each account's current contracts, ignoring coverage gaps."""
    return (
        filter_current_contracts(contracts, period)
        .groupBy("account_id")
        .agg(*contract_date_aggregates())
    )


def get_max_contract_arr(contracts: DataFrame, period: Period) -> DataFrame:
    """Return the ARR of each account's largest current contract."""
    return (
        filter_current_contracts(contracts, period)
        .groupBy("account_id")
        .agg(F.max(_ARR_COL).alias("arr"))
    )


def largest_commitment(contracts: DataFrame) -> DataFrame:
    """Return each account's all-time maximum monthly commitment, omitting accounts that have none."""
    committed = contracts.where(all_not_null("account_id", _CREDITS_COL))
    return committed.groupBy("account_id").agg(
        F.max(_CREDITS_COL).alias("max_commitment")
    )


def find_multi_contract_accounts(contracts: DataFrame) -> DataFrame:
    """Return accounts with at least two of the given contracts, along with their ``contract_count``."""
    counts = (
        contracts.where(all_not_null("account_id"))
        .groupBy("account_id")
        .agg(count("*").alias("contract_count"))
    )
    return counts.where(col("contract_count") > 1)


def rank_contracts(contracts: DataFrame, period: Period) -> DataFrame:
    """Rank current contracts within multi-contract accounts and add the previous contract's ARR and start date.

    Uses a self-join on rank because ``lag`` would need all of an account's contracts in one task.
    """
    current = filter_current_contracts(contracts, period).drop(_CREDITS_COL)
    multi_contract_rows = join_facts(
        current, find_multi_contract_accounts(current), "inner", spread_by="contract_id"
    )
    ranked = with_row_number(
        multi_contract_rows, "contract_rank", CONTRACT_ORDER, within=["account_id"]
    )
    previous_contracts = ranked.select(
        "account_id",
        (col("contract_rank") + 1).alias("contract_rank"),
        col(_ARR_COL).alias("prev_arr"),
        col("start_date").alias("prev_start"),
    )
    return ranked.join(
        previous_contracts, ["account_id", "contract_rank"], "left"
    ).select(
        *current.columns, "contract_rank", "contract_count", "prev_arr", "prev_start"
    )


def summarize_expansions(contracts: DataFrame, period: Period) -> DataFrame:
    """Return ``first_arr`` and an ``expanded`` flag for each account with multiple current contracts.

    An account has expanded if a contract starting after the period start has a higher ARR than its first one.
    """
    first_arr = F.min(struct(*CONTRACT_ORDER))[_ARR_COL]
    max_added_arr = F.max(when(starts_mid_period(period), col(_ARR_COL)))
    return (
        filter_current_contracts(contracts, period)
        .groupBy("account_id")
        .agg(
            count("*").alias("contract_count"),
            first_arr.alias("first_arr"),
            coalesce(max_added_arr > first_arr, lit(False)).alias("expanded"),
        )
        .where(col("contract_count") > 1)
    )


def find_valid_expansions(contracts: DataFrame, period: Period) -> DataFrame:
    """Return expanded accounts with their expansion count and earliest expansion."""
    expanded_accounts = (
        summarize_expansions(contracts, period)
        .where("expanded")
        .select("account_id", "first_arr")
    )
    added_contracts = filter_current_contracts(contracts, period).where(
        starts_mid_period(period)
    )
    earliest = F.min(struct("start_date", _ARR_COL))
    return (
        join_facts(added_contracts, expanded_accounts, "inner", spread_by="contract_id")
        .where(col(_ARR_COL) > col("first_arr"))
        .groupBy("account_id", "first_arr")
        .agg(
            count("*").alias("expansion_count"),
            earliest["start_date"].alias("expansion_start"),
            earliest[_ARR_COL].alias("expansion_arr"),
        )
    )


def compute_coverage_spans(contracts: DataFrame) -> DataFrame:
    """Merge each account's contracts into contiguous coverage spans, with the gap in days after each span.

    Contracts are aggregated into daily counts of start and end events, so window partition size is
    bounded by the number of distinct dates rather than the number of contracts.
    """
    valid_contracts = contracts.where(
        all_not_null("account_id") & (col("start_date") <= col("end_date"))
    )
    boundary_events = array(
        struct(col("start_date").alias("day"), lit(1).alias("step")),
        struct(date_add("end_date", 1).alias("day"), lit(-1).alias("step")),
    )
    account_window = Window.partitionBy("account_id").orderBy("day")
    is_span_start = col("covering") == col("change")
    next_start = lead("span_start").over(
        Window.partitionBy("account_id").orderBy("span_start")
    )
    return (
        valid_contracts.select("account_id", inline(boundary_events))
        .groupBy("account_id", "day")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("opened"))
        .withColumn("covering", F.sum("change").over(account_window))
        .withColumn(
            "span_start", F.max(when(is_span_start, col("day"))).over(account_window)
        )
        .groupBy("account_id", "span_start")
        .agg(
            date_sub(F.max("day"), 1).alias("span_end"),
            F.sum("opened").alias("contract_count"),
            F.max("covering").alias("peak_contracts"),
        )
        .withColumn("gap_days", (datediff(next_start, "span_end") - 1).cast("long"))
    )


def with_gap_credits(spans: DataFrame, usage: DataFrame) -> DataFrame:
    """Add the credits used in the gap after each :func:`compute_coverage_spans` span; null for the last span."""
    gap_start = date_add("span_end", 1)
    gap_end = date_add("span_end", col("gap_days").cast("int"))
    has_gap = all_not_null("gap_days")
    # Include the month in the join key so each daily total matches only the few gaps overlapping that month.
    months = sequence(month_of(gap_start), month_of(gap_end), expr("interval 1 month"))
    gap_months = spans.where(has_gap).select(
        "account_id",
        "span_start",
        "span_end",
        "gap_days",
        explode(months).alias("month_start"),
    )
    daily_usage = usage.groupBy("account_id", "usage_date").agg(
        F.sum("compute_credits_consumed").alias("credits")
    )
    gap_usage = (
        daily_usage.withColumn("month_start", month_of("usage_date"))
        .join(gap_months, ACCOUNT_MONTH)
        .where(col("usage_date").between(gap_start, gap_end))
        .groupBy("account_id", "span_start")
        .agg(F.sum("credits").alias("gap_credits"))
    )
    return spans.join(gap_usage, ["account_id", "span_start"], "left").withColumn(
        "gap_credits", when(has_gap, zero_if_null("gap_credits"))
    )
