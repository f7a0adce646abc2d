"""Tests for contract metrics, trailing windows and scoring variants against hand-calculated values."""

import pytest

from account_pulse import ScoringConfig
from account_pulse.queries import contracts, scores, signals
from tests.helpers import month, collect_rows

YEAR = ("2025-01-01", "2025-12-31")


def test_expansion_must_start_after_january_first_and_exceed_initial_arr(spark, tables):
    terms = [
        ("grew", "2025-01-01", 100),
        ("grew", "2025-02-01", 100),
        ("grew", "2025-03-01", 300),
        ("grew", "2025-04-01", 100.01),
        ("too early", "2024-06-01", 100),
        ("too early", "2025-01-01", 200),
    ]
    data_dir = tables(
        contracts=[
            (str(n), account, start, YEAR[1], arr)
            for n, (account, start, arr) in enumerate(terms)
        ]
    )
    assert collect_rows(contracts.legitimate_expansions(spark, data_dir)) == [
        ("grew", 100, 2, "2025-03-01", 300)
    ]


def test_baseline_uses_latest_contract_and_breaks_ties_by_greatest_id(spark, tables):
    contract_rows = [("C1", "A", "2025-01-01", "2025-03-01", 1, 900)]
    contract_rows += [
        (contract_id, "A", "2025-02-28", "2025-02-28", 1, credits)
        for contract_id, credits in (("C10", 200), ("C9", 100))
    ]
    baseline_df = contracts.latest_contract_baseline(
        spark, tables(contracts=contract_rows)
    )
    assert collect_rows(
        baseline_df,
        "month_start",
        "contract_id",
        "latest_commitment",
        "largest_commitment",
        "differs",
    ) == [
        (month(1), "C1", 900, 900, False),
        (month(2), "C9", 100, 900, True),
        (month(3), "C1", 900, 900, False),
    ]


def test_coverage_spans_merge_adjacent_contracts_and_report_gap_usage(spark, tables):
    day_ranges = [
        ("01", "10"),
        ("05", "06"),
        ("11", "15"),
        ("18", "20"),
        ("22", "25"),
        ("30", "28"),
    ]
    data_dir = tables(
        contracts=[
            (start, "A", f"2025-01-{start}", f"2025-01-{end}")
            for start, end in day_ranges
        ],
        daily_usage_logs=[
            ("L", "A", f"2025-01-{n}", credits)
            for n, credits in ((15, 1), (16, 2), (16, 2), (17, 8), (18, 16))
        ],
    )
    assert collect_rows(
        contracts.contract_coverage_spans(spark, data_dir).drop("account_id")
    ) == [
        ("2025-01-01", "2025-01-15", 3, 2, 2, 12),
        ("2025-01-18", "2025-01-20", 1, 1, 1, 0),
        ("2025-01-22", "2025-01-25", 1, 1, None, None),
    ]


def test_trailing_trend_window_is_exactly_120_days(spark, tables):
    # The 120-day window ending on 31 May starts on 1 February.
    rows = [
        ("L", "A", "2025-01-31", 30),
        ("L", "A", "2025-02-01", 20),
        *[("L", "A", "2025-02-02", 10)] * 2,
    ]
    data_dir = tables(
        accounts=[("A",)],
        contracts=[("C", "A", "2025-01-01", "2025-06-30")],
        daily_usage_logs=rows,
    )
    trend_df = signals.trailing_trend(spark, data_dir)
    assert [
        row[1:]
        for row in collect_rows(
            trend_df, "month_start", "days_observed", "slope_per_day", "trend_score"
        )
    ] == [(1, None, 0), *[(3, -5, 0)] * 3, (2, 0, 50), (0, None, 50)]


def test_daily_trend_scores_growth_lower_than_monthly_trend(spark, tables):
    month_counts = {"long": 7, "also": 7, "short": 2}
    rows = [
        ("L", account, month(n), 10 * n)
        for account in month_counts
        for n in range(1, month_counts[account] + 1)
    ]
    data_dir = tables(
        accounts=[("long",), ("also",), ("short",)], daily_usage_logs=rows
    )
    assert collect_rows(signals.trend_method_comparison(spark, data_dir)) == [
        (100, 50, 1, 1 / 3),
        (100, 75, 2, 2 / 3),
    ]


def test_product_is_deployed_if_used_in_last_30_days(spark, tables):
    purchase_dates = {
        "thirty": None,
        "thirty-one": "2025-01-01",
        "unused": "2025-02-28",
        "later": "2025-03-01",
    }
    usage_dates = {
        "thirty": "2025-01-30",
        "thirty-one": "2025-01-29",
        "later": "2025-02-10",
        "never bought": "2025-02-10",
    }
    data_dir = tables(
        contracts=[("C", "A", "2025-02-01", "2025-02-28")],
        product_purchases=[("A", *purchase) for purchase in purchase_dates.items()] * 2,
        daily_usage_logs=[
            ("L", "A", day, None, product) for product, day in usage_dates.items()
        ],
    )
    assert collect_rows(signals.product_deployment(spark, data_dir)) == [
        ("A", month(2), 3, 1, 33.33)
    ]


def test_full_signal_scores_include_standard_score_for_same_config(spark, tables):
    data_dir = tables(
        accounts=[("A",)],
        contracts=[
            ("C1", "A", "2025-01-01", "2025-01-31", 1000, 200),
            ("C2", "A", "2025-01-15", "2025-01-31", 1000, 100),
        ],
        daily_usage_logs=[
            ("L", "A", "2025-01-10", 22, "P1"),
            ("L", "A", "2025-01-20", 33, "P1"),
        ],
        product_purchases=[("A", "P1"), ("A", "P2")],
        support_tickets=[("T", "A", 1, "2025-01-31")],
    )
    # The standard score is 6.25 + 1.6125 + 10 + 15. The daily trend method adds 3.75 (a neutral trend score, halved).
    assert collect_rows(scores.full_signal_scores(spark, data_dir)) == [
        ("A", month(1), 50, 50, 70, 100, 50, 61.5, "At Risk", 32.86)
    ]
    assert collect_rows(
        scores.full_signal_scores(spark, data_dir, ScoringConfig(trend="daily")),
        "standard_score",
    ) == [(36.61,)]


def test_strict_cleaning_excludes_refund_and_pre_contract_usage_days(spark, tables):
    daily_usage = [
        ("A", "05", 11),
        ("A", "12", 55),
        ("A", "13", -11),
        ("clean", "10", 55),
    ]
    data_dir = tables(
        accounts=[("A",), ("clean",)],
        contracts=[
            (account, account, "2025-01-10", "2025-01-31", 1000, 100)
            for account in ("A", "clean")
        ],
        daily_usage_logs=[
            ("L", account, f"2025-01-{day}", credits)
            for account, day, credits in daily_usage
        ],
    )
    assert collect_rows(scores.strict_cleaning_impact(spark, data_dir)) == [
        ("A", month(1), 34.92, 33.31, "Churning", "Churning")
    ]


def test_commitment_resets_at_contract_start_and_end(spark, tables):
    contract_rows = [
        ("C1", "A", "2025-03-31", "2025-05-31", 1000, 300),
        ("C2", "A", "2025-04-21", "2025-05-10", 1000, 900),
        ("C3", "A", "2025-05-20", "2025-06-30", 1000, None),
    ]
    data_dir = tables(
        accounts=[("A",)],
        contracts=contract_rows,
        daily_usage_logs=[("L", "A", "2025-04-02", 550)],
    )
    actual = collect_rows(scores.expansion_reset_scores(spark, data_dir))
    assert [row[2] for row in actual] == [
        300,
        500,
        pytest.approx((10 * 900 + 21 * 300) / 31),
        None,
    ]
    assert actual[1][3:] == (1.1, False, 100, 50.83, "At Risk", 39.72)
