"""Test weekly scores, ticket text signals and health narratives. All tickets and companies are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from account_pulse import ScoringPlan, read_sources
from account_pulse.config import DEFAULT_CONFIG
from account_pulse.operators import contracts, interventions, ticket_text, weekly
from account_pulse.queries import outcomes, scores
from tests.helpers import day, make_df, make_sources, collect_rows

YEAR = ("2025-01-01", "2025-12-31")


def test_early_warning_triggers_in_first_week_without_usage(spark):
    usage_dates = [day("2025-01-01") + timedelta(offset) for offset in range(152)]
    sources = make_sources(
        spark,
        csm_reps=[("E", None, None, "Enterprise"), ("M", None, None, "Mid-Market")],
        accounts=[
            ("large", None, None, "E"),
            ("small", None, None, "E"),
            ("mid-market", None, None, "M"),
        ],
        contracts=[
            (account_id, account_id, *YEAR, arr, 300)
            for account_id, arr in (
                ("large", 10**6),
                ("small", 999_999),
                ("mid-market", 10**7),
            )
        ],
        daily_usage_logs=[("L", "large", usage_date, 11) for usage_date in usage_dates],
    )
    weekly_df = weekly.compute_weekly_scores(sources, DEFAULT_CONFIG)
    assert collect_rows(
        weekly_df.groupBy("account_id").agg(count("*"), F.min("week_start"))
    ) == [("large", 53, "2024-12-30")]
    usage_drop_df = weekly_df.where(
        col("week_start").between("2025-05-26", "2025-06-02")
    )
    columns = (
        "week_start",
        "consumption_score",
        "deployment_score",
        "score_change",
        "early_warning",
    )
    assert collect_rows(usage_drop_df, *columns) == [
        ("2025-05-26", 100, 100, 0, False),
        ("2025-06-02", 75, 75, -12.5, True),
    ]


def test_scores_partial_weeks_at_year_boundaries(spark):
    def collect_weekly_scores(*usage_dates):
        sources = make_sources(
            spark,
            csm_reps=[("E", None, None, "Enterprise")],
            accounts=[("A", None, None, "E")],
            contracts=[("C", "A", *YEAR, 10**6, 300)],
            daily_usage_logs=[("L", "A", usage_date, 11) for usage_date in usage_dates],
        )
        columns = ("week_start", "consumption_score", "deployment_score", "trend_score")
        return collect_rows(
            weekly.compute_weekly_scores(sources, DEFAULT_CONFIG), *columns
        )

    # Only 5 days of the first week and 24 days of the last four weeks fall within the year.
    first_week, *_, last_week = collect_weekly_scores(
        "2024-12-31", "2025-01-02", "2025-12-30", "2026-01-01"
    )
    assert (first_week, last_week) == (
        ("2024-12-30", 20, 20, 50),
        ("2025-12-29", 4.17, 4.17, 50),
    )
    steady_usage_scores = collect_weekly_scores(
        *(day("2025-01-01") + timedelta(offset) for offset in range(365))
    )
    assert [row[1:] for row in steady_usage_scores] == [(100, 100, 50)] * 53


def test_weekly_scores_are_point_in_time_correct(spark, typical_dir):
    sources = read_sources(spark, typical_dir)
    cutoff_date = day("2025-06-29")
    as_of_sources = sources.replace(
        daily_usage_logs=sources.daily_usage_logs.where(
            col("usage_date") <= cutoff_date
        ),
        health_snapshots=sources.health_snapshots.where(
            col("snapshot_date") <= cutoff_date
        ),
        contracts=sources.contracts.where(col("start_date") <= cutoff_date),
    )
    as_of_df, full_history_df = (
        weekly.compute_weekly_scores(s, DEFAULT_CONFIG).where(
            col("week_start") < cutoff_date
        )
        for s in (as_of_sources, sources)
    )
    assert collect_rows(as_of_df) == collect_rows(full_history_df) != []


EXPECTED_SIGNALS_BY_TEXT = {
    None: ("neutral", "normal", False, False),
    "": ("neutral", "normal", False, False),
    "Export FAILS. Please call today.": ("negative", "high", False, False),
    "Thanks for the quick help, no\n  hurry.": ("positive", "low", False, False),
    "This is not urgent and there are no errors.": ("neutral", "low", False, False),
    "Can we wait? No. Errors everywhere.": ("negative", "normal", False, False),
    "We won’t renew; it is the third time.": ("neutral", "normal", True, True),
    "The terrors of a greater stalemate.": ("neutral", "normal", False, False),
    "GRÖßERE STÖRUNG im Werk": ("negative", "high", False, False),
    "至急ご確認ください。解約します。": ("neutral", "high", True, False),
    "  at line\n" * 5000
    + "We are weighing other suppliers.": ("neutral", "normal", True, False),
}


def test_extracts_signals_from_ticket_text(spark):
    tickets_df = make_df(
        spark,
        "original string, ticket_text string",
        [(text, text) for text in EXPECTED_SIGNALS_BY_TEXT],
    )
    results = collect_rows(
        ticket_text.with_text_signals(tickets_df),
        "original",
        "sentiment",
        "urgency",
        "churn_language",
        "recurring_issue",
    )
    assert {row[0]: row[1:] for row in results} == EXPECTED_SIGNALS_BY_TEXT


def test_text_signals_include_evidence_and_support_custom_lexicon(spark):
    tickets_df = make_df(
        spark, "ticket_text string", [("Slow and stale, but thanks. No rush.",)]
    )
    assert collect_rows(
        ticket_text.with_text_signals(tickets_df), "sentiment_score", "evidence"
    ) == [(pytest.approx(-1 / 3), "slow, stale, thanks, no rush")]
    lexicon = ticket_text.Lexicon(negative="", urgent="stale, slow")
    assert collect_rows(
        ticket_text.with_text_signals(tickets_df, lexicon), "sentiment", "urgency"
    ) == [("positive", "high")]


def test_narrative_explains_score_and_recommends_next_step(spark):
    sources = make_sources(
        spark,
        accounts=[("A", "Acme 100%")],
        contracts=[("C", "A", "2025-01-01", "2025-02-28", 1000, 100)],
        daily_usage_logs=[("L", "A", "2025-01-05", 150)],
    )
    narratives_df = interventions.build_health_narratives(
        ScoringPlan(sources).book, sources.accounts, DEFAULT_CONFIG
    )
    january, february = narratives_df.orderBy("month_start").collect()
    assert (
        "150% of its committed credits" in january.narrative
        and "larger contract" in january.outreach_brief
    )
    assert february.narrative == (
        "Acme 100% scored 20.00 in February 2025: status Churning, imminent renewal risk. "
        "That is 22.06 points lower than in January 2025. "
        "It loses most on consumption, 25.00 points, because the credits used do not match the commitment. "
        "It used 0% of its committed credits. "
        "Its usage pattern is flagged as anomalous, which halves the trend score."
    )
    assert february.outreach_brief.startswith(
        "Next step: Immediate escalation. Involve the head of customer success."
    )


def test_narrative_reports_missing_data_for_month_without_snapshots(spark):
    account_ids = ("unobserved", "yellow")
    sources = make_sources(
        spark,
        accounts=[(account_id,) for account_id in account_ids],
        contracts=[
            (account_id, account_id, "2025-03-01", "2025-03-31", 1000, 250)
            for account_id in account_ids
        ],
        daily_usage_logs=[
            ("L", account_id, day("2025-02-28") + timedelta(n), 10)
            for account_id in account_ids
            for n in range(25)
        ],
        health_snapshots=[("Yellow", "yellow", "2025-03-01")],
    )
    narratives_df = interventions.build_health_narratives(
        ScoringPlan(sources).book, sources.accounts, DEFAULT_CONFIG
    )
    unobserved, yellow = (
        narratives_df.where("lagging_dimension = 'stability'")
        .orderBy("account_id")
        .collect()
    )
    assert (
        "no platform health data" in unobserved.narrative
        and "incidents" not in unobserved.outreach_brief
    )
    assert (
        "not been consistently green" in yellow.narrative
        and "incidents" in yellow.outreach_brief
    )


def test_builds_complete_narratives_only_for_scores_below_80(spark, awkward_dir):
    narratives_df = outcomes.health_narratives(spark, awkward_dir)
    low_scores_df = scores.account_scores_monthly(spark, awkward_dir).where(
        "health_score < 80"
    )
    assert collect_rows(narratives_df, "account_id", "month_start") == collect_rows(
        low_scores_df, "account_id", "month_start"
    )
    for score, narrative, brief in collect_rows(
        narratives_df, "health_score", "narrative", "outreach_brief"
    ):
        assert f"scored {score:.2f}" in narrative and "null" not in narrative + brief
