"""Test audits, cohorts and data quality reports against hand-computed boundary cases."""

import pytest

from account_pulse.operators import integrity
from account_pulse.queries import audits, quality, signals
from tests.helpers import make_sources, month, count_shuffle_records, collect_rows

JANUARY = ("2025-01-01", "2025-01-31")


def make_usage_rows(*rows):
    return [("L", *row) for row in rows]


def test_key_integrity(spark, tables):
    data_dir = tables(
        csm_reps=[("R",)],
        accounts=[("A", None, None, "R")] * 2 + [(None, None, None, "r")],
        contracts=[("C", "a")],
        daily_usage_logs=[
            ("resent", "A", None, 1, None, "2025-01-01"),
            ("resent", "A", None, 1, None, "2025-01-02"),
            ("corrected", "B", None, 1, None, "2025-01-01"),
            ("corrected", "B", None, None, None, "2025-01-02"),
        ],
        health_snapshots=[
            ("Red", "A", "2025-01-01"),
            ("Green", "A", "2025-01-01"),
            ("Red", "A"),
            ("Red", "A"),
        ],
    )
    assert collect_rows(quality.dq_key_integrity(spark, data_dir)) == [
        ("accounts", 3, 1, 1, 0, 1),
        ("contracts", 1, 0, 0, 0, 1),
        ("csm_reps", 1, 0, 0, 0, 0),
        ("daily_usage_logs", 4, 0, 2, 1, 2),
        ("health_snapshots", 4, 2, 1, 1, 0),
    ]


def test_skewed_foreign_keys_are_aggregated_before_shuffle(spark, at_scale):
    usage_df = spark.range(50_000).selectExpr(
        "string(id % 10) AS log_id", "if(id % 10 = 0, 'B', 'A') AS account_id"
    )
    sources = make_sources(spark, accounts=[("A",)] * 2).replace(
        daily_usage_logs=usage_df
    )
    audit_rows = []
    assert (
        count_shuffle_records(
            spark,
            lambda: audit_rows.extend(
                collect_rows(integrity.audit_key_integrity(sources))
            ),
        )
        < 5000
    )
    assert ("daily_usage_logs", 50_000, 0, 10, 0, 5000) in audit_rows


def test_counts_orphaned_and_future_usage_separately(spark, tables):
    rows = make_usage_rows(
        ("A", "2025-12-31"),
        ("A", "2026-01-01"),
        ("a", "2026-01-01"),
        (None, None),
        (None, None),
    )
    assert collect_rows(
        quality.stray_usage_counts(
            spark, tables(accounts=[("A",)] * 2, daily_usage_logs=rows)
        )
    ) == [(5, 3, 2, 1)]


def test_fault_report_and_check_details_identify_violations(spark, tables):
    orphaned_rows = [
        (account_id, "2024-05-01", 1)
        for account_id in ("W", "W", "X", "Y", "Z", "GHOST_1")
    ]
    data_dir = tables(
        accounts=[("A",), (None,), (None,)],
        contracts=[("C1", "A", *JANUARY, 100), ("C2", "A", *JANUARY, 100)],
        daily_usage_logs=make_usage_rows(
            *orphaned_rows,
            ("A", "2025-01-09", -1),
            ("A", "2025-02-01", -1),
            (None, "2026-01-01", 1),
        ),
    )
    violations_df = quality.dq_fault_report(spark, data_dir)
    assert collect_rows(
        violations_df.where("account_id is null or account_id < 'X'")
    ) == [
        (
            "contract_date_usage_check",
            "daily_usage_logs",
            "A",
            1,
            "2025-02-01",
            "2025-02-01",
            False,
        ),
        (
            "future_usage_check",
            "daily_usage_logs",
            None,
            1,
            "2026-01-01",
            "2026-01-01",
            False,
        ),
        (
            "negative_consumption_check",
            "daily_usage_logs",
            "A",
            2,
            "2025-01-09",
            "2025-02-01",
            False,
        ),
        ("null_account_id_check", "accounts", None, 2, None, None, False),
        ("null_account_id_check", "daily_usage_logs", None, 1, None, None, False),
        (
            "orphaned_usage_check",
            "daily_usage_logs",
            "GHOST_1",
            1,
            "2024-05-01",
            "2024-05-01",
            True,
        ),
        (
            "orphaned_usage_check",
            "daily_usage_logs",
            "W",
            2,
            "2024-05-01",
            "2024-05-01",
            False,
        ),
        ("overlapping_contracts_check", "contracts", "A", 2, None, None, False),
    ]
    details = dict(
        collect_rows(quality.dq_verdicts(spark, data_dir), "test_name", "detail")
    )
    assert details["orphaned_usage_check"].endswith("such as 'W', 'X', 'Y'.")
    assert (
        details["null_account_id_check"]
        == "3 row(s) without an account id: 2 in accounts, 1 in daily_usage_logs."
    )


def test_finds_shelfware_and_high_value_subset_above_median_arr(spark, tables):
    arr_by_account = {"idle": 400, "refunded": 200, "only later": 300, "last year": 0}
    data_dir = tables(
        accounts=[(account_id,) for account_id in arr_by_account],
        contracts=[
            (account_id, account_id, *JANUARY, arr)
            for account_id, arr in (arr_by_account | {"unlisted": 9000}).items()
        ],
        daily_usage_logs=make_usage_rows(
            ("refunded", "2025-01-01", 5),
            ("refunded", "2025-12-31", -5),
            ("only later", "2026-01-01", 5),
            ("last year", "2024-01-01", 0.01),
        ),
    )
    assert collect_rows(
        audits.shelfware_accounts(spark, data_dir), "account_id", "usage_rows"
    ) == [("idle", 0), ("only later", 0), ("refunded", 2)]
    assert collect_rows(audits.high_value_shelfware(spark, data_dir)) == [
        ("idle", month(1), 400, 250),
        ("only later", month(1), 300, 250),
    ]


def test_spike_must_exceed_fifty_times_next_month_usage(spark, tables):
    rows = make_usage_rows(
        *(
            (account_id, "2025-01-31", credits)
            for account_id, credits in (("at", 100), ("above", 100.01), ("alone", 1))
        ),
        *((account_id, "2025-02-01", 2) for account_id in ("at", "above")),
        ("later", "2025-03-01", 9),
    )
    spikes_df = audits.spike_drop_accounts(spark, tables(daily_usage_logs=rows))
    assert collect_rows(spikes_df) == [("above", 100.01, 2), ("alone", 1, 0)]


def test_consistent_overage_compares_one_twelfth_of_total_usage_to_max_commitment(
    spark, tables
):
    contract_rows = [
        (account_id, account_id, *JANUARY, 1, 10)
        for account_id in ("at", "above", "once larger")
    ]
    data_dir = tables(
        contracts=[
            *contract_rows,
            ("old", "once larger", "2020-01-01", "2020-12-31", 1, 100),
        ],
        daily_usage_logs=make_usage_rows(
            ("at", "2025-01-01", 144),
            ("above", "2024-01-01", 147),
            ("once larger", "2025-01-01", 999),
        ),
    )
    assert collect_rows(audits.consistent_overage_accounts(spark, data_dir)) == [
        ("above", 12.25, 10)
    ]


def test_account_is_counted_in_every_matching_cohort(spark, tables):
    data_dir = tables(
        accounts=[("idle",), ("wild",), ("plain",)],
        contracts=[
            (account_id, account_id, *JANUARY, 1000, 100)
            for account_id in ("idle", "wild", "plain")
        ],
        daily_usage_logs=make_usage_rows(
            ("wild", "2025-01-01", 2000), ("plain", "2025-03-01", 1)
        ),
    )
    # An account with no data scores 10 + 10.0005 + 7.5. Usage in only one month removes the 7.5 trend points,
    # and a single-day overage adds 22.0575.
    assert collect_rows(audits.cohort_score_audit(spark, data_dir)) == [
        ("other", "Churning", 1, 1, 20, 0, 0),
        ("overage", "Critical", 1, 1, 42.06, 1, 1),
        ("shelfware", "Churning", 1, 1, 27.5, 0, 0),
        ("spike_drop", "Critical", 1, 1, 42.06, 1, 1),
    ]


def test_negligible_usage_is_below_two_percent_of_daily_commitment(spark, tables):
    daily_usage = [(1, 0.99), (2, 1), (3, 0.5), (3, 0.5), (4, None), (5, 9), (5, -9)]
    data_dir = tables(
        accounts=[("A",)],
        contracts=[("C", "A", "2025-04-01", "2025-04-30", 1, 1500)],
        daily_usage_logs=make_usage_rows(
            *(("A", f"2025-04-0{day}", credits) for day, credits in daily_usage)
        ),
    )
    assert collect_rows(audits.token_usage_audit(spark, data_dir)) == [
        ("A", month(4), 5, 3, 10)
    ]


def test_account_is_flagged_inactive_from_thirtieth_day_without_usage(spark, tables):
    data_dir = tables(
        accounts=[
            (account_id, None, None, "R")
            for account_id in ("thirty", "thirty", "twenty-nine", "never", "resumed")
        ],
        daily_usage_logs=make_usage_rows(
            ("thirty", "2025-09-15", 1),
            ("thirty", "2025-09-15", -5),
            ("thirty", "2025-10-01", 0),
            ("thirty", "2025-10-16", 9),
            ("twenty-nine", "2025-09-16", 1),
            ("never", "2024-12-31", 1),
            ("resumed", "2025-01-01", 1),
            ("resumed", "2025-10-15", 1),
            ("unlisted", "2025-01-01", 1),
        ),
    )
    assert collect_rows(signals.dark_accounts_on_day(spark, data_dir)) == [
        ("thirty", "R", "2025-09-15", 30)
    ]
