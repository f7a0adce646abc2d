"""Test rollups and compensation against hand-computed values at rule boundaries."""

from decimal import Decimal

from account_pulse import Weights
from account_pulse.config import DEFAULT_CONFIG, REPORTING_YEAR
from account_pulse.operators import pay, rollups, validation
from account_pulse.operators.scoring import DIMENSION_SCORES
from account_pulse.queries import scores
from tests.helpers import day, make_df, month, collect_rows, write_tables

REP_SCORES_SCHEMA = "csm_id string, month_start date, health_score decimal(24,2), region string, total_arr decimal(28,0)"
ACCOUNT_SCORES_SCHEMA = "account_id string, month_start date, rep_id string, current_arr decimal(28,2), health_score decimal(24,2), "
ACCOUNT_SCORES_SCHEMA += "health_status string, " + ", ".join(
    f"{name} decimal(24,2)" for name in DIMENSION_SCORES
)


def rep_scores(spark, **scores_by_rep):
    rows = [
        (rep_id, month(n), score)
        for rep_id, monthly_scores in scores_by_rep.items()
        for n, score in monthly_scores.items()
    ]
    return make_df(spark, REP_SCORES_SCHEMA, rows), make_df(
        spark, "csm_reps", [(rep_id,) for rep_id in scores_by_rep]
    )


def test_compensation_tier_lower_bounds_are_inclusive(spark):
    rep_scores_df, _ = rep_scores(
        spark, R=dict(enumerate([80, 79.99, 65, 64.99, 50, 49.99, None], start=1))
    )
    assert [
        row[3:]
        for row in collect_rows(rollups.assign_compensation_tiers(rep_scores_df))
    ] == [
        (100, False),
        (85, False),
        (85, False),
        (70, False),
        (70, False),
        (50, True),
        (None, None),
    ]


def test_payouts_apply_shadow_inherited_and_score_based_rules(spark):
    monthly_scores = {3: 40, 4: 60, 5: 55, 6: 54.99, 7: 49.99, 8: None, 9: 62, 10: 70}
    # The 180-day window starting on 4 April ends on 30 September.
    assignments_df = make_df(
        spark,
        "book_assignments",
        [("R", "2025-04-04")] * 2 + [("S", "2025-04-01"), ("S", "2025-05-31")],
    )
    input_dfs = rep_scores(spark, R=monthly_scores, S={1: None, 4: 60, 5: 50, 6: 40})
    payouts_df = pay.compute_payouts(
        *input_dfs, assignments_df, REPORTING_YEAR, pay.PayRules()
    )
    assert [row[3:] for row in collect_rows(payouts_df)] == [
        (50, "shadow", None, None, 100, False),
        (70, "inherited", "2025-04-04", 0, 100, False),
        (70, "inherited", "2025-04-04", -5, 85, False),
        (70, "inherited", "2025-04-04", -5.01, 70, False),
        (50, "inherited", "2025-04-04", -10.01, 50, True),
        (None, "inherited", "2025-04-04", None, None, None),
        (70, "inherited", "2025-04-04", 2, 100, False),
        (85, "score", None, None, 85, False),
        (None, "shadow", None, None, 100, False),
        (70, "inherited", "2025-04-01", 0, 100, False),
        (70, "inherited", "2025-05-31", 0, 100, False),
        (50, "inherited", "2025-05-31", -10, 70, False),
    ]


def test_payout_run_overwrites_previous_output(spark, tmp_path):
    def run_payouts(end_date, **options):
        tables = {"csm_reps": [("R",)], "accounts": [("A", None, None, "R")]}
        data_dir = write_tables(
            tmp_path / "data",
            contracts=[("C", "A", "2025-01-01", end_date, 1000, 100)],
            **tables,
        )
        scores.rep_payout_run(spark, data_dir, output_folder=str(tmp_path), **options)
        return collect_rows(
            spark.read.parquet(str(tmp_path / "rep_payouts")).groupBy("basis").count()
        )

    assert run_payouts("2025-12-31") == [("score", 9), ("shadow", 3)]
    assert run_payouts("2025-06-30", shadow_start=day("2024-12-31")) == [
        ("score", 4),
        ("shadow", 2),
    ]


def test_inherited_book_window_includes_month_ends_within_180_days(spark):
    start_dates = ("2025-04-03", "2025-04-04", "2025-07-05", "2025-07-06", "2025-12-31")
    assignments_df = make_df(
        spark,
        "book_assignments",
        [("unlisted", start_dates[0]), *(("R", start) for start in start_dates)],
    )
    input_dfs = rep_scores(spark, R={n: 50 + n for n in range(1, 13)})
    deltas_df = validation.compute_inherited_book_delta(
        *input_dfs, assignments_df, REPORTING_YEAR
    )
    assert collect_rows(
        deltas_df, "inherited_on", "months_scored", "score_delta", "window_complete"
    ) == [
        ("2025-04-03", 5, 4, True),
        ("2025-04-04", 6, 5, True),
        ("2025-07-05", 6, 5, True),
        ("2025-07-06", 6, 5, False),
        ("2025-12-31", 1, None, False),
    ]


def test_score_change_is_decomposed_into_dimension_and_mix_effects(spark):
    account_scores = [
        ("stays", month(1), "R", 100, 50, None, 40, 40, 50, 66.67),
        ("stays", month(2), "R", 100, 60, None, 80, 40.08, 49.9, 66.67),
        ("joins", month(2), "R", 300, 20, None, 0, 0, 50, 66.67),
        ("stays", month(4), "R", 100, 99, None, 99, 99, 99, 99),
    ]
    # The retained account holds 25% of ARR, so its changes contribute 2.5, 0.005 and -0.005 points.
    drivers_df = pay.compute_score_drivers(
        make_df(spark, ACCOUNT_SCORES_SCHEMA, account_scores),
        make_df(spark, "csm_reps", [("R",)]),
        Weights(),
    )
    assert collect_rows(drivers_df) == [
        ("R", month(2), -20, 1, 2.5, 0.01, -0.01, 0, -22.5)
    ]


def test_regional_score_weights_scored_reps_by_arr(spark):
    rows = [
        (80, "West", 300),
        (40, "West", 100),
        (None, "West", 600),
        (70, "west", 0),
        (55, None, 10),
    ]
    regions_df = rollups.compute_regional_weighted_score(
        make_df(spark, REP_SCORES_SCHEMA, [("R", month(1), *row) for row in rows])
    )
    assert collect_rows(regions_df.drop("month_start")) == [
        (None, 1, 10, 55),
        ("West", 3, 1000, 70),
        ("west", 1, 0, None),
    ]


def test_executive_summary_has_one_row_per_slice(spark):
    account_scores = [
        ("A", month(1), "R", 300, 90, "Healthy"),
        ("B", month(1), "S", 100, 10, "Churning"),
        ("C", month(1), "unlisted", 999, 50, "At Risk"),
    ]
    reps_df = make_df(
        spark,
        "csm_reps",
        [("R", None, "West", "Enterprise"), ("S", None, None, "Enterprise")],
    )
    columns = (
        "slice_level",
        "region",
        "segment",
        "mean_score",
        "weighted_score",
        "arr_at_risk",
        "healthy",
        "churning",
    )
    assert collect_rows(
        rollups.build_executive_summary(
            make_df(spark, ACCOUNT_SCORES_SCHEMA, account_scores), reps_df
        ),
        *columns,
    ) == [
        ("all", None, None, 50, 70, 100, 1, 1),
        ("region", None, None, 10, 10, 100, 0, 1),
        ("region", "West", None, 90, 90, 0, 1, 0),
        ("region_segment", None, "Enterprise", 10, 10, 100, 0, 1),
        ("region_segment", "West", "Enterprise", 90, 90, 0, 1, 0),
        ("segment", None, "Enterprise", 50, 70, 100, 1, 1),
    ]


def test_higher_trend_weight_lowers_declining_account_status_and_rep_tier(spark):
    account_scores_df = make_df(
        spark,
        ACCOUNT_SCORES_SCHEMA,
        [("A", month(1), "R", 100, 71, "Monitor", 80, 80, 80, 80, 20)],
    )
    impact_df = rollups.compute_weight_change_impact(
        account_scores_df,
        make_df(spark, "csm_reps", [("R",)]),
        scores.TREND_HEAVY_WEIGHTS,
        DEFAULT_CONFIG,
    )
    assert collect_rows(impact_df) == [("R", month(1), 71, 62, 85, 70, 1)]


def test_arr_floor_excludes_accounts_below_threshold(spark):
    account_scores = [
        ("A", month(1), "R", 300, 90),
        ("B", month(1), "R", 100, 10),
        ("B", month(2), "R", Decimal("299.99"), 60),
    ]
    assert collect_rows(
        rollups.compute_arr_floor_impact(
            make_df(spark, ACCOUNT_SCORES_SCHEMA, account_scores),
            make_df(spark, "csm_reps", [("R",)]),
            300,
        )
    ) == [
        ("R", month(1), 1, 1, 100, 70, 90, 85, 100),
        ("R", month(2), 1, 0, 299.99, 60, None, 70, None),
    ]
