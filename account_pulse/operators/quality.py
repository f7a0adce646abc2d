"""Six data quality checks on the source tables, producing failing rows, a quarantine log and clean usage.

Each check can run independently. The full suite uses :func:`find_usage_failures`, which applies all five
usage checks in a single pass over the log. Joining to accounts avoids shuffling the log: if the account
lookup is too large to broadcast, the log is first aggregated to find the few accounts that may fail a check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from account_pulse.config import Period, QualityRules
from account_pulse.functions.choices import all_not_null, first_match
from account_pulse.functions.dates import in_period
from account_pulse.functions.exact import zero_if_null
from account_pulse.operators import contracts as terms
from account_pulse.operators.joins import (
    get_distinct_account_ids,
    fits_broadcast,
    join_aggregates,
    join_facts,
    union_all,
)
from account_pulse.operators.ranking import with_previous_row
from account_pulse.operators.usage import CREDITS, filter_usage_to_period
from account_pulse.sources.tables import Sources
from account_pulse.sources.workspace import checkpoint_eagerly

ORPHANED_USAGE_CHECK = "orphaned_usage_check"
OVERLAPPING_CONTRACTS_CHECK = "overlapping_contracts_check"
NEGATIVE_USAGE_CHECK = "negative_consumption_check"
FUTURE_USAGE_CHECK = "future_usage_check"
OUTSIDE_CONTRACT_CHECK = "contract_date_usage_check"
NULL_ID_CHECK = "null_account_id_check"
CHECKS = (
    ORPHANED_USAGE_CHECK,
    OVERLAPPING_CONTRACTS_CHECK,
    NEGATIVE_USAGE_CHECK,
    FUTURE_USAGE_CHECK,
    OUTSIDE_CONTRACT_CHECK,
    NULL_ID_CHECK,
)

ACCEPTED = "accepted"

# Source tables that have an account_id column.
ACCOUNT_TABLES = ("accounts", "contracts", "daily_usage_logs", "health_snapshots")

USAGE_COLUMNS = ("log_id", "account_id", "usage_date", CREDITS)

_FAILURE_REASONS = {
    ORPHANED_USAGE_CHECK: "The account id is not in the account list",
    OVERLAPPING_CONTRACTS_CHECK: "A contract added during the period is no larger than the one before it",
    NEGATIVE_USAGE_CHECK: "The credits are negative",
    FUTURE_USAGE_CHECK: "The usage is dated after the end of the reporting period",
    NULL_ID_CHECK: "The row has no account id",
}

# Failure reasons for usage outside the account's contract dates.
NO_CONTRACT = "No active contract found for this account"
BEFORE_CONTRACT = "Usage before contract start date"
AFTER_CONTRACT = "Usage after contract end date"


def _is_negative() -> Column:
    return col(CREDITS) < 0


def _is_future(period: Period) -> Column:
    return col("usage_date") > period.end


def _is_expected_orphan(rules: QualityRules) -> Column:
    return col("account_id").startswith(rules.expected_orphan_prefix)


def _contract_failure_reason(period: Period, date_column: str = "usage_date") -> Column:
    """Return the failure reason for in-period usage outside its joined contract bounds, otherwise null."""
    usage_date = col(date_column)
    failure_cases = [
        (col("latest_end").isNull(), NO_CONTRACT),
        (usage_date < col("earliest_start"), BEFORE_CONTRACT),
        (usage_date > col("latest_end"), AFTER_CONTRACT),
    ]
    return when(in_period(date_column, period), first_match(failure_cases))


def _label_failures(df: DataFrame, check: str, *columns: Column | str) -> DataFrame:
    return df.select(
        lit(check).alias("test_name"),
        *columns,
        lit(_FAILURE_REASONS[check]).alias("failure_reason"),
    )


def _join_account_lookup(
    usage: DataFrame, account_lookup: DataFrame, period: Period | None = None
) -> DataFrame:
    """Left join usage to ``account_lookup``, which holds the ``listed`` flag, a period's contract bounds, or both.

    If the lookup is too large to broadcast, only flagged accounts are joined: those that are unknown,
    or whose first or last usage in the period falls outside their contract bounds. Rows for all
    other accounts get default values that pass the checks.
    """
    if fits_broadcast(account_lookup):
        return usage.join(broadcast(account_lookup), "account_id", "left")

    is_flagged = (
        col("listed").isNull() if "listed" in account_lookup.columns else lit(False)
    )
    passing_defaults, usage_date = {"listed": True}, lit(None).cast("date")
    if period:
        is_flagged |= coalesce(
            _contract_failure_reason(period, "first_day"),
            _contract_failure_reason(period, "last_day"),
        ).isNotNull()
        passing_defaults |= {"earliest_start": period.start, "latest_end": period.end}
        usage_date = when(in_period("usage_date", period), col("usage_date"))
    date_ranges = usage.where(all_not_null("account_id")).groupBy("account_id")
    date_ranges = date_ranges.agg(
        F.min(usage_date).alias("first_day"), F.max(usage_date).alias("last_day")
    )
    flagged_accounts = join_aggregates(
        date_ranges, account_lookup, ["account_id"]
    ).where(is_flagged)
    flagged_accounts = checkpoint_eagerly(
        flagged_accounts.select(*account_lookup.columns, lit(True).alias("suspect"))
    )

    is_valid_account = all_not_null("account_id") & col("suspect").isNull()
    columns_to_fill = passing_defaults.keys() & account_lookup.columns
    filled_columns = {
        name: when(is_valid_account, passing_defaults[name]).otherwise(col(name))
        for name in columns_to_fill
    }
    return (
        join_facts(usage, flagged_accounts, "left", spread_by="usage_date")
        .withColumns(filled_columns)
        .drop("suspect")
    )


def _with_known_account_flag(usage: DataFrame, accounts: DataFrame) -> DataFrame:
    return _join_account_lookup(
        usage, get_distinct_account_ids(accounts).withColumn("listed", lit(True))
    )


def find_orphaned_usage(
    usage: DataFrame, accounts: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return usage rows with an unknown account ID, flagging IDs with the configured prefix as ``expected``."""
    orphans = _with_known_account_flag(
        usage.where(all_not_null("account_id")), accounts
    ).where(col("listed").isNull())
    return _label_failures(
        orphans,
        ORPHANED_USAGE_CHECK,
        *USAGE_COLUMNS,
        _is_expected_orphan(rules).alias("expected"),
    )


def find_negative_usage(usage: DataFrame) -> DataFrame:
    """Return usage rows with negative credits."""
    return _label_failures(
        usage.where(_is_negative()), NEGATIVE_USAGE_CHECK, *USAGE_COLUMNS
    )


def find_future_usage(usage: DataFrame, period: Period) -> DataFrame:
    """Return usage rows dated after the end of the period."""
    return _label_failures(
        usage.where(_is_future(period)), FUTURE_USAGE_CHECK, *USAGE_COLUMNS
    )


def with_contract_failure_reason(
    usage: DataFrame, contracts: DataFrame, period: Period
) -> DataFrame:
    """Add ``failure_reason``, set for in-period usage outside the account's contract bounds and null otherwise."""
    usage_with_bounds = _join_account_lookup(
        usage, terms.get_contract_bounds(contracts, period), period
    )
    return usage_with_bounds.select(
        *usage.columns, _contract_failure_reason(period).alias("failure_reason")
    )


def find_usage_outside_contract(
    usage: DataFrame, contracts: DataFrame, period: Period
) -> DataFrame:
    """Return in-period usage rows that are outside the account's contract bounds or have no current contract."""
    return (
        with_contract_failure_reason(
            usage.where(in_period("usage_date", period)), contracts, period
        )
        .where(all_not_null("failure_reason"))
        .select(
            lit(OUTSIDE_CONTRACT_CHECK).alias("test_name"),
            *USAGE_COLUMNS,
            "failure_reason",
        )
    )


def find_non_growing_contracts(contracts: DataFrame, period: Period) -> DataFrame:
    """Return contracts starting mid-period whose ARR does not exceed that of the account's previous contract."""
    prior_arr = col("previous.annual_commit_dollars")
    is_non_growing = col("annual_commit_dollars") <= zero_if_null(prior_arr)
    is_mid_period_addition = all_not_null("previous") & terms.starts_mid_period(period)
    current_contracts = terms.filter_current_contracts(contracts, period).select(
        "account_id", *terms.CONTRACT_ORDER
    )
    return _label_failures(
        with_previous_row(
            current_contracts, terms.CONTRACT_ORDER, within=["account_id"]
        ).where(is_mid_period_addition & is_non_growing),
        OVERLAPPING_CONTRACTS_CHECK,
        "account_id",
        "contract_id",
        "start_date",
        "annual_commit_dollars",
        prior_arr.alias("prior_contract_arr"),
    )


def find_unexplained_overlaps(contracts: DataFrame, period: Period) -> DataFrame:
    """Return all current contracts for accounts that have multiple contracts but no expansion."""
    non_expanded_accounts = (
        terms.summarize_expansions(contracts, period)
        .where(~col("expanded"))
        .select("account_id")
    )
    current_contracts = terms.filter_current_contracts(contracts, period)
    return join_facts(
        current_contracts, non_expanded_accounts, "left_semi", spread_by="contract_id"
    ).select(*contracts.columns)


def find_null_account_ids(
    sources: Sources, table_names: Sequence[str] = ACCOUNT_TABLES
) -> DataFrame:
    """Return rows with a null account ID from the given source tables."""
    record_id_columns = {
        "contracts": col("contract_id"),
        "daily_usage_logs": col("log_id"),
    }
    return union_all(
        _label_failures(
            df.where(col("account_id").isNull()),
            NULL_ID_CHECK,
            lit(table_name).alias("source_table"),
            record_id_columns.get(table_name, lit(None).cast("string")).alias(
                "record_id"
            ),
        )
        for table_name, df in sources.by_name(table_names).items()
    )


def _with_account_metadata(
    usage: DataFrame, accounts: DataFrame, contracts: DataFrame, period: Period
) -> DataFrame:
    """Add the account's ``listed`` flag and contract bounds to usage in a single join."""
    known_accounts = accounts.where(all_not_null("account_id")).select(
        "account_id", lit(True).alias("listed")
    )
    account_lookup = (
        union_all(
            [
                known_accounts,
                terms.filter_current_contracts(contracts, period).select(
                    "account_id", "start_date", "end_date"
                ),
            ]
        )
        .groupBy("account_id")
        .agg(F.max("listed").alias("listed"), *terms.contract_date_aggregates())
    )
    return _join_account_lookup(usage, account_lookup, period)


def _usage_failure_reasons(period: Period) -> dict[str, Column]:
    """Map each usage check to its failure reason (null on pass). Requires :func:`_with_account_metadata` columns."""
    conditions = {
        ORPHANED_USAGE_CHECK: all_not_null("account_id") & col("listed").isNull(),
        NEGATIVE_USAGE_CHECK: _is_negative(),
        FUTURE_USAGE_CHECK: _is_future(period),
        NULL_ID_CHECK: col("account_id").isNull(),
    }
    failure_reasons = {
        check: when(condition, _FAILURE_REASONS[check])
        for check, condition in conditions.items()
    }
    return {**failure_reasons, OUTSIDE_CONTRACT_CHECK: _contract_failure_reason(period)}


def find_usage_failures(
    sources: Sources, period: Period, rules: QualityRules
) -> DataFrame:
    """Return one row per usage record and failed check, flagging known orphans as ``expected``."""
    failure_reasons = _usage_failure_reasons(period)
    check_results = [
        struct(lit(check).alias("test_name"), reason.alias("failure_reason"))
        for check, reason in failure_reasons.items()
    ]
    return (
        _with_account_metadata(
            sources.daily_usage_logs, sources.accounts, sources.contracts, period
        )
        .where(coalesce(*failure_reasons.values()).isNotNull())
        .select(*USAGE_COLUMNS, inline(array(*check_results)))
        .where(all_not_null("failure_reason"))
        .withColumn(
            "expected",
            (col("test_name") == ORPHANED_USAGE_CHECK) & _is_expected_orphan(rules),
        )
    )


def find_non_usage_null_ids(sources: Sources) -> DataFrame:
    """Return rows with a null account ID from the tables not covered by :func:`find_usage_failures`."""
    return find_null_account_ids(
        sources,
        [
            table_name
            for table_name in ACCOUNT_TABLES
            if table_name != "daily_usage_logs"
        ],
    )


def quarantine(
    usage_failures: DataFrame, contracts: DataFrame, period: Period
) -> DataFrame:
    """Build the quarantine log: one row per usage or contract record and failed check, except the null ID check."""
    usage_rows = usage_failures.where(
        col("test_name") != NULL_ID_CHECK
    ).withColumnRenamed("test_name", "dq_test")
    contract_rows = find_unexplained_overlaps(contracts, period).withColumn(
        "dq_test", lit(OVERLAPPING_CONTRACTS_CHECK)
    )
    return union_all([usage_rows.select("dq_test", *USAGE_COLUMNS), contract_rows])


def summarize_failures(
    usage_failures: DataFrame, sources: Sources, period: Period
) -> DataFrame:
    """Count quarantined and null-ID rows by check, source table and account, with their usage date range."""
    overlaps = find_unexplained_overlaps(sources.contracts, period).withColumn(
        "test_name", lit(OVERLAPPING_CONTRACTS_CHECK)
    )
    failures = [
        usage_failures.withColumn("source_table", lit("daily_usage_logs")),
        overlaps.withColumn("source_table", lit("contracts")),
        find_non_usage_null_ids(sources),
    ]
    usage_date = when(col("test_name") != NULL_ID_CHECK, col("usage_date"))
    return (
        union_all(failures)
        .groupBy("test_name", "source_table", "account_id")
        .agg(
            count("*").alias("failing_rows"),
            F.min(usage_date).alias("first_date"),
            F.max(usage_date).alias("last_date"),
            coalesce(F.max("expected"), lit(False)).alias("expected"),
        )
    )


def find_assertion_failures(
    usage_failures: DataFrame, sources: Sources, period: Period
) -> DataFrame:
    """Return rows that fail any of the stricter warehouse assertions. Only expected orphans are exempt."""
    usage_rows = (
        usage_failures.where(~col("expected"))
        .drop("expected")
        .withColumnRenamed("log_id", "record_id")
    )
    contract_rows = find_non_growing_contracts(
        sources.contracts, period
    ).withColumnRenamed("contract_id", "record_id")
    return union_all(
        [
            find_non_usage_null_ids(sources),
            usage_rows.withColumn("source_table", lit("daily_usage_logs")),
            contract_rows.withColumn("source_table", lit("contracts")),
        ]
    )


def summarize_assertions(failures: DataFrame) -> DataFrame:
    """Return ``failing_rows`` and ``passed`` for every check, even those absent from :func:`find_assertion_failures`."""
    counts = failures.agg(
        *(count_if(col("test_name") == check).alias(check) for check in CHECKS)
    )
    results = counts.unpivot([], list(CHECKS), "test_name", "failing_rows")
    return results.withColumn("passed", col("failing_rows") == 0)


def clean_usage(usage: DataFrame, accounts: DataFrame, period: Period) -> DataFrame:
    """Filter usage to the rows used for scoring: those for known accounts, dated within the period."""
    return (
        _with_known_account_flag(filter_usage_to_period(usage, period), accounts)
        .where("listed")
        .select(*usage.columns)
    )


def with_check_outcome(
    usage: DataFrame, accounts: DataFrame, contracts: DataFrame, period: Period
) -> DataFrame:
    """Add an ``outcome`` column with the first row-level check that fails, or ``accepted`` if all pass."""
    outcomes = [
        (col("account_id").isNull(), "null_account"),
        (col("listed").isNull(), "orphaned"),
        (_is_negative(), "negative"),
        (
            col("usage_date").isNull() | ~in_period("usage_date", period),
            "out_of_period",
        ),
        (_contract_failure_reason(period).isNotNull(), "outside_contract"),
    ]
    enriched_usage = _with_account_metadata(usage, accounts, contracts, period)
    return enriched_usage.select(
        *usage.columns, first_match(outcomes, ACCEPTED).alias("outcome")
    )


def strict_clean_usage(
    usage: DataFrame, accounts: DataFrame, contracts: DataFrame, period: Period
) -> DataFrame:
    """Filter usage like :func:`clean_usage`, also dropping negative credits and rows outside contract bounds."""
    checked_usage = with_check_outcome(
        filter_usage_to_period(usage, period), accounts, contracts, period
    )
    return checked_usage.where(col("outcome") == ACCEPTED).drop("outcome")


def drop_quarantined_rows(sources: Sources, period: Period) -> Sources:
    """Return the sources without quarantined rows or rows with a null account ID."""
    usage = sources.daily_usage_logs
    passes_all_checks = coalesce(*_usage_failure_reasons(period).values()).isNull()
    overlaps = find_unexplained_overlaps(sources.contracts, period)
    has_account_id = all_not_null("account_id")
    return sources.replace(
        accounts=sources.accounts.where(has_account_id),
        contracts=sources.contracts.where(has_account_id).join(
            overlaps, "contract_id", "left_anti"
        ),
        daily_usage_logs=_with_account_metadata(
            usage, sources.accounts, sources.contracts, period
        )
        .where(passes_all_checks)
        .select(*usage.columns),
        health_snapshots=sources.health_snapshots.where(has_account_id),
    )
