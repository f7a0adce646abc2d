"""Test intervention queues and score validation metrics against hand-computed values at target boundaries."""

import pytest

from account_pulse import StatusBands, Weights
from account_pulse.config import REPORTING_YEAR
from account_pulse.operators import calibration, interventions, validation
from account_pulse.operators.scoring import DIMENSION_SCORES
from tests.helpers import day, make_df, month, collect_rows

SCORES_SCHEMA = "account_id string, month_start date, health_score decimal(24,2), health_status string, rep_id string, "
SCORES_SCHEMA += ", ".join(f"{name} decimal(24,2)" for name in DIMENSION_SCORES)
RENEWALS_SCHEMA = "renewed boolean, health_score decimal(24,2), health_status string, renewal_date date"

SCORE_DIP_ROWS = [
    ("A", month(5), 85, "Healthy"),
    ("A", month(6), 40, "Critical"),
    ("A", month(7), 85, "Healthy"),
]


def test_attention_queue_ranks_lowest_score_first_and_reports_lagging_dimension(spark):
    rows = [
        ("fine", month(1), 80, "Healthy", "R", 80, 80, 80, 80, 80),
        ("B", month(1), 75, "Monitor", "R", 50, 50, 100, 100, 100),
        ("A", month(1), 75, "Monitor", "R", 100, 60, 100, 100, 0),
        ("C", month(1), 62, "At Risk", "R", 60, 60, 10, 100, 100),
    ]
    queue_df = interventions.build_attention_queue(
        make_df(spark, SCORES_SCHEMA, rows), Weights()
    )
    assert collect_rows(
        queue_df,
        "queue_position",
        "account_id",
        "renewal_risk",
        "lagging_dimension",
        "points_lost",
    ) == [
        (1, "C", "High", "stability", 18),
        (2, "A", "Moderate", "trend", 15),
        (3, "B", "Moderate", "consumption", 12.5),
    ]


def test_status_transitions_compare_with_previous_scored_month(spark):
    scores_df = make_df(
        spark,
        SCORES_SCHEMA,
        [
            *SCORE_DIP_ROWS,
            ("A", month(8), 90, "Healthy"),
            ("A", month(11), 79, "Monitor"),
        ],
    )
    transitions = collect_rows(
        interventions.find_status_transitions(scores_df),
        "month_start",
        "previous_month",
        "direction",
        "healthy_to_monitor",
    )
    assert transitions == [
        (month(6), month(5), "down", False),
        (month(7), month(6), "up", False),
        (month(11), month(8), "down", True),
    ]


def test_outcomes_are_attributed_to_preceding_action(spark):
    actions_df = make_df(
        spark,
        "csm_actions",
        [("R", "A", "2025-06-30", "escalated"), ("R", "A", "2025-06-01", "dismissed")],
    )
    assert collect_rows(
        validation.summarize_action_outcomes(
            make_df(spark, SCORES_SCHEMA, SCORE_DIP_ROWS), actions_df
        )
    ) == [("Critical", "escalated", 1, 45, 1, 0), ("Healthy", "none", 1, -45, 0, 1)]


def test_time_to_intervention_starts_at_month_end_with_target_under_14_days(spark):
    scores_df = make_df(
        spark,
        SCORES_SCHEMA,
        [
            (name, *row[1:], name)
            for name in ("at once", "slow", "never")
            for row in SCORE_DIP_ROWS
        ],
    )
    action_dates = [
        ("at once", "06-30"),
        ("at once", "07-20"),
        ("slow", "07-14"),
        ("never", "06-29"),
    ]
    actions_df = make_df(
        spark,
        "csm_actions",
        [(None, name, f"2025-{month_day}") for name, month_day in action_dates],
    )
    assert collect_rows(
        validation.compute_time_to_intervention(
            interventions.find_status_transitions(scores_df), actions_df
        )
    ) == [
        ("at once", 1, 1, 0, True),
        ("never", 1, 0, None, None),
        ("slow", 1, 1, 14, False),
    ]


def test_thirty_percent_expert_disagreement_misses_target(spark):
    scores_df = make_df(
        spark, SCORES_SCHEMA, [("safe", month(1), 50), ("risky", month(1), 49.99)]
    )
    expert_labels = (
        [("safe", False)] * 4
        + [("risky", True)] * 3
        + [("safe", True)] * 2
        + [("risky", False), ("risky", None)]
    )
    reviews = [
        (account_id, f"2025-01-{n:02}", label)
        for n, (account_id, label) in enumerate(expert_labels, start=1)
    ]
    disagreement_df = validation.compute_expert_disagreement(
        scores_df, make_df(spark, "expert_reviews", reviews + reviews[:3])
    )
    assert collect_rows(disagreement_df) == [(month(1), 10, 2, 1, 0.3, False)]


def test_renewal_joins_score_of_last_complete_month_90_days_earlier(spark):
    renewals_df = make_df(
        spark,
        "renewals",
        [
            ("A", "2025-09-27", True),
            ("A", "2025-09-28", False),
            ("A", "2025-08-28", True),
        ],
    )
    labelled_df = validation.join_renewal_scores(
        make_df(spark, SCORES_SCHEMA, SCORE_DIP_ROWS), renewals_df
    )
    assert collect_rows(labelled_df, "renewal_date", "month_start") == [
        ("2025-09-27", month(5)),
        ("2025-09-28", month(6)),
    ]


def test_seventy_percent_precision_meets_target(spark):
    rows = (
        [(True, 80)] * 7
        + [(False, 80)] * 3
        + [(True, 79.99)] * 3
        + [(False, 79.99)] * 7
    )
    precision_df = validation.compute_renewal_precision(
        make_df(spark, RENEWALS_SCHEMA, rows), StatusBands()
    )
    assert collect_rows(precision_df) == [
        (20, 10, 10, 7, 0.7, True, pytest.approx(0.4))
    ]


def test_fifteen_point_renewal_lift_meets_target_for_at_risk_accounts(spark):
    rows = [(n < 1, 50, "At Risk", "2025-09-30") for n in range(4)] + [
        (n < 2, 50, "At Risk", "2025-10-01") for n in range(5)
    ]
    lift_df = validation.compute_renewal_lift(
        make_df(spark, RENEWALS_SCHEMA, [*rows, (True, 90, "Healthy", "2025-10-01")]),
        day("2025-10-01"),
    )
    assert collect_rows(lift_df) == [
        ("At Risk", 4, 5, 0.25, 0.4, 15, True),
        ("Healthy", 0, 1, None, 1, None, None),
    ]


def test_best_threshold_is_lowest_with_maximum_class_separation(spark):
    labelled_df = make_df(
        spark,
        RENEWALS_SCHEMA,
        [(True, 90), (True, 70), (False, 75), (False, 60.99), (False, -3)],
    )
    thresholds = collect_rows(calibration.evaluate_healthy_thresholds(labelled_df))
    assert [row[0] for row in thresholds if row[-1]] == [61] and len(thresholds) == 101
    assert thresholds[0][1:6] == (2, 2, 0.5, 1, pytest.approx(1 / 3))
    assert thresholds[70][1:6] == (2, 1, pytest.approx(2 / 3), 1, pytest.approx(2 / 3))
    assert thresholds[91][1:6] == (0, 0, None, 0, 0)


def test_seventy_percent_weekly_rep_adoption_meets_target(spark):
    actions = [(f"R{n}", "A", "2024-12-30") for n in range(7)] + [
        (f"R{n}", "A", "2025-01-12") for n in (0, 0, 1, 99)
    ]
    reps_df = make_df(spark, "csm_reps", [(f"R{n}",) for n in range(10)])
    weekly_adoption = collect_rows(
        validation.compute_rep_adoption(
            reps_df, make_df(spark, "csm_actions", actions), REPORTING_YEAR
        )
    )
    assert len(weekly_adoption) == 53
    assert weekly_adoption[:3] == [
        ("2024-12-30", 7, 10, 0.7, True),
        ("2025-01-06", 2, 10, 0.2, False),
        ("2025-01-13", 0, 10, 0, False),
    ]


def test_revenue_retention_compares_month_end_arr_with_closing_arr(spark):
    contract_terms = [
        ("grew", "01-01", "12-31", 100),
        ("grew", "12-31", "12-31", 50),
        ("shrank", "06-30", "12-30", 300),
        ("shrank", "07-01", "12-31", 100),
        ("lost", "01-01", "06-30", 100),
        ("left early", "01-01", "06-29", 999),
    ]
    contracts = [
        (str(n), account_id, f"2025-{start}", f"2025-{end}", arr)
        for n, (account_id, start, end, arr) in enumerate(contract_terms)
    ]
    scores = [
        (account_id, month(n), 85, "Healthy")
        for account_id in {row[0] for row in contract_terms}
        for n in (6, 12)
    ]
    retention_df = validation.compute_revenue_retention(
        make_df(spark, SCORES_SCHEMA, scores),
        make_df(spark, "contracts", contracts),
        REPORTING_YEAR,
        REPORTING_YEAR.end,
    )
    assert collect_rows(retention_df) == [
        (month(6), "Healthy", 3, 1, 500, 50, 200, 100, 250, 0.5, 1 / 3)
    ]
