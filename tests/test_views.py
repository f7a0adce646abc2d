"""Tests for the dashboard views against hand-calculated expected values."""

from pyspark.sql.functions import lit

from account_pulse.operators import profiles, views
from tests.helpers import make_df, month, collect_rows

SCORES_SCHEMA = (
    "health_score decimal(24,2), health_status string, consumption_score decimal(24,2)"
)
REP_SCORES_SCHEMA = "month_start date, region string, health_score decimal(24,2), total_arr long, arr_at_risk long"


def test_portfolio_kpis_with_tied_statuses(spark):
    rows = [
        (90, "Healthy"),
        (80, "Healthy"),
        (50, "At Risk"),
        (50.1, "At Risk"),
        (70, "Monitor"),
        (20.2, "Churning"),
    ]
    assert collect_rows(views.portfolio_kpis(make_df(spark, SCORES_SCHEMA, rows))) == [
        (6, 60.1, 50.1, 3, 1)
    ]
    assert collect_rows(views.portfolio_kpis(make_df(spark, SCORES_SCHEMA))) == [
        (0, 0, 0, 0, 0)
    ]


def test_regions_are_ranked_by_rounded_unweighted_mean(spark):
    rows = [
        ("West", 80.1, 900, 5),
        ("West", None, 100, 0),
        ("East", 40.06, 1, 1),
        (None, 40.14, 2, 0),
        ("APAC", 40, 3, 0),
    ]
    reps = make_df(spark, REP_SCORES_SCHEMA, [(month(12), *row) for row in rows])
    summary = views.build_regional_summary(
        reps.withColumns({"accounts_at_risk": lit(1), "upsell_opportunities": lit(2)})
    )
    assert collect_rows(summary.drop("month_start")) == [
        (1, "East", 40.1, 1, 1, 1, 2),
        (2, "West", 40.1, 1000, 5, 2, 4),
        (3, None, 40.1, 2, 0, 1, 2),
        (4, "APAC", 40, 3, 0, 1, 2),
    ]


def test_filter_accounts_returns_first_100_matches_with_total_count(spark):
    status_industry_pairs = [
        ("Churning", "Software"),
        ("Churning", "software"),
        ("Healthy", "Software"),
        ("Churning", None),
    ]
    rows = [
        (f"A{i:03}", "Named" if i else "", *status_industry_pairs[i % 4])
        for i in reversed(range(520))
    ]
    placeholder_columns = (
        "health_score",
        "consumption_score",
        "deployment_score",
        "trend_score",
        "arr",
        "overage_flag",
        "anomaly_flag",
    )
    detail = make_df(
        spark,
        "account_id string, company_name string, health_status string, industry string",
        rows,
    )
    page = views.filter_accounts(
        detail.withColumns(dict.fromkeys(placeholder_columns, lit(0))),
        "Churning",
        "Software",
    )
    assert collect_rows(
        page, "list_position", "account_id", "display_name", "total_matches"
    ) == [(i + 1, f"A{4 * i:03}", "Named" if i else "A000", 130) for i in range(100)]


def test_filter_options_are_distinct_and_in_code_point_order(spark):
    industries = [
        (month(12), industry)
        for industry in ("retail", "Retail", "Retail", " Retail", "", None)
    ]
    reps = make_df(
        spark,
        REP_SCORES_SCHEMA,
        [(month(12), region) for region in ("West", "EMEA", None)],
    )
    options = views.get_filter_options(
        make_df(spark, "month_start date, industry string", industries), reps
    )
    assert collect_rows(options, "filter_name", "list_position", "option_value") == [
        ("industry", 1, " Retail"),
        ("industry", 2, "Retail"),
        ("industry", 3, "retail"),
        ("region", 1, "EMEA"),
        ("region", 2, "West"),
    ]


def test_status_distribution_and_low_consumption_status_counts(spark):
    scores = make_df(
        spark,
        SCORES_SCHEMA,
        [(0, "Healthy", 5)] * 13 + [(0, "Churning", 4.99)] * 2 + [(0, "Critical", -1)],
    )
    assert collect_rows(profiles.compute_status_distribution(scores)) == [
        (1, "Healthy", 13, 81.3),
        (2, "Churning", 2, 12.5),
        (3, "Critical", 1, 6.3),
    ]
    assert collect_rows(profiles.count_low_consumption_statuses(scores)) == [
        ("Churning", 2),
        ("Critical", 1),
    ]
