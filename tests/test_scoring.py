"""Tests for scoring against hand-calculated values and invariants that must hold for every run."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from account_pulse import Period, ScoringConfig, ScoringPlan, StatusBands, read_sources
from account_pulse.config import DEFAULT_CONFIG, REPORTING_YEAR
from account_pulse.operators import contracts, rollups, scoring, trend, usage
from account_pulse.plans import score_variants
from tests.helpers import day, make_df, make_sources, collect_rows

YEAR = ("2025-01-01", "2025-12-31")
JANUARY = day("2025-01-01")


def compute_january_scores(spark, *columns, **rows_by_table):
    accounts = [
        (account,)
        for account in {contract[1] for contract in rows_by_table["contracts"]}
    ]
    plan = ScoringPlan(
        make_sources(spark, accounts=accounts, **rows_by_table), month=JANUARY
    )
    return [
        row[1:] for row in collect_rows(plan.account_scores, "account_id", *columns)
    ]


def test_single_contract_day_counts_as_full_month(spark):
    contract_rows = [
        ("C1", "edges", "2025-01-31", "2025-03-01"),
        ("C2", "expired", "2024-01-01", "2024-12-31"),
        ("C3", "reversed", "2025-06-20", "2025-06-10"),
        ("C4", "undated", None, "2025-12-31"),
    ]
    months_df = contracts.explode_contract_months(
        make_df(spark, "contracts", contract_rows), REPORTING_YEAR
    )
    assert collect_rows(months_df, "account_id", "month_start") == [
        ("edges", "2025-01-01"),
        ("edges", "2025-02-01"),
        ("edges", "2025-03-01"),
        ("reversed", "2025-06-01"),
    ]


def test_day_with_any_usage_row_counts_as_active(spark):
    rows = [
        ("L1", "A", "2025-01-01", 10),
        ("L1", "A", "2025-01-01", 5),
        ("L2", "A", "2025-01-31", None),
    ]
    totals_df = usage.compute_monthly_totals(
        make_df(spark, "daily_usage_logs", rows), REPORTING_YEAR
    )
    assert collect_rows(usage.monthly_consumption(totals_df)) == [
        ("A", "2025-01-01", 15, 2)
    ]


def test_consumption_score_is_capped_and_penalised_for_overage(spark):
    cases = [
        (55, 100),
        (100, 100),
        (110, 100),
        (120, 100),
        (121, 100),
        (-11, 100),
        (50, 0),
        (50, None),
    ]
    actual = compute_january_scores(
        spark,
        "consumption_score",
        "overage_flag",
        contracts=[
            (f"C{n}", f"A{n}", *YEAR, 1000, commitment)
            for n, (_, commitment) in enumerate(cases)
        ],
        daily_usage_logs=[
            (f"L{n}", f"A{n}", JANUARY, credits) for n, (credits, _) in enumerate(cases)
        ],
    )
    assert actual == [
        (50, False),
        (90.91, False),
        (100, False),
        (100, False),
        (85, True),
        (-10, False),
        (0, None),
        (0, None),
    ]


def test_maximum_refund_does_not_overflow(spark):
    ((score, status),) = compute_january_scores(
        spark,
        "consumption_score",
        "health_status",
        contracts=[("C", "A", *YEAR, "9999999999999999.99", 1)],
        daily_usage_logs=[("L", "A", JANUARY, "-9999999999999999.99")] * 11,
    )
    assert (score, status) == (pytest.approx(-1e19), "Churning")


def test_second_contract_of_any_size_gives_full_expansion_score(spark):
    cases = [[1_000_000], [1_000_000, 1_300_000], [1_000_000, 200_000], [0], [None]]
    contract_rows = [
        (f"C{n}{m}", f"A{n}", *YEAR, amount, 100)
        for n, amounts in enumerate(cases)
        for m, amount in enumerate(amounts)
    ]
    assert compute_january_scores(
        spark, "expansion_score", contracts=contract_rows
    ) == [(66.67,), (100,), (100,), (66.67,), (66.67,)]


def test_trend_thresholds_are_exclusive_and_spike_halves_score(spark):
    cases = {
        "growing": ({1: 100, 2: 110, 3: 120}, 100),
        "exactly five percent": ({1: 95, 2: 100, 3: 105}, 75),
        "flat": ({1: "0.10", 2: "0.10", 3: "0.10"}, 50),
        "fading": ({1: 110, 2: 100, 3: 90}, 25),
        "exactly minus fifteen percent": ({1: 115, 2: 100, 3: 85}, 0),
        "spike": ({1: 75, 12: 25}, 12.5),
        "exactly seventy percent at first": ({1: 70, 12: 30}, 25),
        "one month": ({3: 100}, 0),
    }
    rows = [
        ("L", name, f"2025-{month:02}-15", credits)
        for name, (credits_by_month, _) in cases.items()
        for month, credits in credits_by_month.items()
    ]
    plan = ScoringPlan(
        make_sources(spark, accounts=[(name,) for name in cases], daily_usage_logs=rows)
    )
    assert dict(collect_rows(plan.engagement_trend, "account_id", "trend_score")) == {
        name: score for name, (_, score) in cases.items()
    }


def test_daily_trend_requires_seven_rows(spark):
    rows = [
        ("L", name, f"2025-01-0{n + 1}", 10 * n)
        for name, count in (("six", 6), ("seven", 7))
        for n in range(count)
    ]
    trend_df = trend.fit_daily_trend(
        usage.compute_monthly_totals(
            make_df(spark, "daily_usage_logs", rows), REPORTING_YEAR
        )
    )
    assert collect_rows(trend_df, "account_id", "slope_per_day", "raw_trend_score") == [
        ("seven", 10, 100),
        ("six", 0, 50),
    ]


def test_health_status_uses_unrounded_score(spark):
    schema = ", ".join(f"{name} decimal(5,2)" for name in scoring.DIMENSION_SCORES)
    dimensions_df = make_df(
        spark, schema, [(90.91, 54.84, 86.67, 66.67, 75), (69.98, 100, 100, 66.67, 50)]
    )
    assert collect_rows(
        scoring.with_health(dimensions_df, DEFAULT_CONFIG), *scoring.HEALTH
    ) == [(75.02, "Monitor"), (80, "Monitor")]
    lower_threshold_config = ScoringConfig(bands=StatusBands(healthy=76))
    assert collect_rows(
        scoring.with_health(dimensions_df, lower_threshold_config), "health_status"
    ) == [("Healthy",), ("Monitor",)]


def test_rep_score_is_weighted_by_arr(spark):
    schema = (
        "rep_id string, month_start date, current_arr decimal(18,2), health_score decimal(5,2), "
        "health_status string, overage_flag boolean, anomaly_flag boolean"
    )
    rows = [
        ("R", JANUARY, 10_000_000, 20),
        *[("R", JANUARY, 100_000, 90)] * 20,
        ("unpaid", JANUARY, 0, 90),
    ]
    rep_scores_df = rollups.rep_scores(
        make_df(spark, schema, rows),
        make_df(spark, "csm_reps", [("R",), ("unpaid",), ("idle",)]),
    )
    assert collect_rows(
        rep_scores_df,
        "csm_id",
        "health_score",
        "total_accounts",
        "accounts_at_risk",
        "arr_at_risk",
    ) == [
        ("R", 31.67, 21, 1, 10_000_000),
        ("unpaid", None, 1, 0, 0),
    ]


def test_rep_rollup_stays_within_account_score_range_and_preserves_total_arr(
    spark, typical_dir
):
    plan = ScoringPlan(read_sources(spark, typical_dir))
    score_ranges_df = plan.book.groupBy(
        col("rep_id").alias("csm_id"), "month_start"
    ).agg(
        F.min("health_score").alias("lowest"),
        F.max("health_score").alias("highest"),
        F.sum("current_arr").alias("arr"),
    )
    reps = plan.rep_scores.join(score_ranges_df, rollups.REP_MONTH).collect()
    assert reps
    assert all(rep.lowest <= rep.health_score <= rep.highest for rep in reps if rep.arr)
    assert all(abs(rep.total_arr - rep.arr) <= 0.5 for rep in reps)


def test_scores_are_unaffected_by_invalid_rows_row_order_and_session_settings(
    spark, settings, awkward_dir
):
    sources = read_sources(spark, awkward_dir)
    expected = collect_rows(ScoringPlan(sources).account_scores)
    usage_df = sources.daily_usage_logs
    invalid_df = usage_df.withColumn("account_id", lit("nobody")).union(
        usage_df.withColumn("usage_date", lit(day("2026-01-01")))
    )
    noisy_sources = sources.replace(
        daily_usage_logs=usage_df.union(invalid_df).repartition(7),
        accounts=sources.accounts.union(sources.accounts),
    )
    settings(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    assert collect_rows(ScoringPlan(noisy_sources).account_scores) == expected


def test_single_month_scores_match_full_year_run(spark, awkward_dir):
    sources = read_sources(spark, awkward_dir)
    june_df = ScoringPlan(sources).account_scores.where(F.month("month_start") == 6)
    for totals_df in (None, ScoringPlan(sources).usage_totals):
        assert collect_rows(
            ScoringPlan(
                sources, month=day("2025-06-01"), usage_totals=totals_df
            ).account_scores
        ) == collect_rows(june_df)
    with pytest.raises(ValueError, match="outside the period"):
        ScoringPlan(sources, month=day("2026-01-01"))


def test_fiscal_year_is_scored_from_its_start_month(spark):
    sources = make_sources(
        spark,
        accounts=[("A",)],
        contracts=[("C", "A", "2020-01-01", "2030-01-01", 1000, 100)],
        daily_usage_logs=[("L1", "A", "2023-07-03", 90), ("L2", "A", "2024-02-29", 10)],
    )
    scores_df = ScoringPlan(
        sources, ScoringConfig(Period(day("2023-07-01"), day("2024-06-30")))
    ).account_scores
    monthly_scores = collect_rows(
        scores_df, "month_start", "deployment_score", "anomaly_flag"
    )
    assert len(monthly_scores) == 12
    assert (monthly_scores[0], monthly_scores[7]) == (
        ("2023-07-01", 3.23, True),
        ("2024-02-01", 3.45, True),
    )


def test_point_in_time_scores_ignore_future_data(spark, small_dir):
    sources = read_sources(spark, small_dir)
    cutoff = day("2025-06-30")
    sources_at_cutoff = sources.replace(
        daily_usage_logs=sources.daily_usage_logs.where(col("usage_date") <= cutoff),
        health_snapshots=sources.health_snapshots.where(col("snapshot_date") <= cutoff),
        contracts=sources.contracts.where(col("start_date") <= cutoff),
    )
    expected_df, actual_df = (
        score_variants.compute_point_in_time_scores(s).where(
            col("month_start") <= cutoff
        )
        for s in (sources_at_cutoff, sources)
    )
    assert collect_rows(expected_df) == collect_rows(actual_df)
