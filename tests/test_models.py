"""Test models and approximations with no SQL equivalent against brute-force references and holdout data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from account_pulse import ScoringPlan, Weights, read_sources
from account_pulse.config import REPORTING_YEAR, Period
from account_pulse.operators import calibration, isolation_forest, sketches, snapshots
from account_pulse.operators.scoring import DIMENSION_SCORES
from account_pulse.queries import audits, outcomes, scores, signals
from tests.helpers import day, make_df, collect_rows

POINTS_SCHEMA = "account_id string, x double, y double"
LABELLED_SCHEMA = (
    "account_id string, renewal_date date, renewed boolean, health_score double, "
    + ", ".join(f"{name} double" for name in DIMENSION_SCORES)
)


def make_points_with_outliers(inlier_count, outliers=0):
    rng = np.random.default_rng(0)
    inliers = [
        (f"usual{n}", *map(float, rng.normal(size=2))) for n in range(inlier_count)
    ]
    return inliers + [
        (f"odd{n}", 8 * math.cos(n), 8 * math.sin(n)) for n in range(outliers)
    ]


def test_isolation_forest_flags_outliers_regardless_of_row_order(spark):
    points = make_points_with_outliers(2000, outliers=20)
    flags = collect_rows(
        isolation_forest.flag_anomalies(make_df(spark, POINTS_SCHEMA, points))
    )
    assert all(
        flagged for account_id, _, flagged in flags if account_id.startswith("odd")
    )
    assert (
        collect_rows(
            isolation_forest.flag_anomalies(
                make_df(spark, POINTS_SCHEMA, points[::-1]).repartition(5)
            )
        )
        == flags
    )
    assert (
        collect_rows(
            isolation_forest.flag_anomalies(
                make_df(spark, POINTS_SCHEMA, points), seed=7
            )
        )
        != flags
    )


def test_forest_scores_match_tree_traversal_for_unseen_accounts(spark):
    forest = isolation_forest.fit(
        make_df(spark, POINTS_SCHEMA, make_points_with_outliers(600)), ["x", "y"]
    )
    assert forest.sample_size == 256 and forest.path_length.shape == (100, 256)

    def get_path_length(point, tree, node=0):
        if node >= 255:
            return forest.path_length[tree, node - 255]
        goes_right = (
            point[forest.split_feature[tree, node]] > forest.split_value[tree, node]
        )
        return get_path_length(point, tree, 2 * node + (2 if goes_right else 1))

    unseen_points = {"centre": (0.0, 0.0), "edge": (2.0, 0.0), "far": (9.0, 9.0)}
    unseen_df = make_df(
        spark, POINTS_SCHEMA, [(name, *point) for name, point in unseen_points.items()]
    )
    actual = dict(collect_rows(isolation_forest.score(unseen_df, forest)))
    mean_path_lengths = {
        name: np.mean([get_path_length(point, tree) for tree in range(100)])
        for name, point in unseen_points.items()
    }
    assert actual == pytest.approx(
        {name: 2 ** (-length / 10.2448) for name, length in mean_path_lengths.items()},
        rel=1e-4,
    )
    assert actual["centre"] < 0.45 < actual["edge"] < 0.7 < actual["far"]


def test_each_tree_samples_independently_from_all_accounts(spark):
    accounts_df = spark.range(1_000_000).select(
        col("id").cast("string").alias("account_id")
    )
    candidates_df = isolation_forest.sample_tree_candidates(
        accounts_df, 1_000_000, tree_count=100, sample_size=256, seed=42
    )
    row_count, distinct_count = candidates_df.agg(
        F.count("*"), count_distinct("account_id")
    ).first()
    assert (
        row_count == pytest.approx(51_200, rel=0.03)
        and distinct_count > 0.96 * row_count
    )


@pytest.mark.parametrize("size", [0, 1, 2, 300, 70_000])
def test_identical_accounts_are_not_flagged_as_anomalies(spark, size):
    identical_df = spark.range(size).select(
        col("id").cast("string").alias("account_id"), lit(1.0).alias("x")
    )
    actual = collect_rows(
        isolation_forest.flag_anomalies(identical_df)
        .groupBy("anomaly_score", "anomaly_flag")
        .count()
    )
    assert actual == ([(pytest.approx(0.5), False, size)] if size else [])


@pytest.mark.parametrize(
    "flags, features, unusual",
    [
        (signals.isolation_forest_flags, signals.anomaly_features, "m1_share > 0.7"),
        (
            signals.daily_forest_flags,
            signals.daily_anomaly_features,
            "longest_zero_run > 270",
        ),
    ],
)
def test_top_five_percent_are_flagged_and_known_anomalies_score_higher(
    spark, typical_dir, flags, features, unusual
):
    scored_pdf = (
        features(spark, typical_dir)
        .join(flags(spark, typical_dir), "account_id", "full")
        .toPandas()
    )
    assert (
        scored_pdf.notna().all(axis=None)
        and scored_pdf.anomaly_score.between(0, 1).all()
    )
    assert (
        scored_pdf.anomaly_flag
        == (scored_pdf.anomaly_score > scored_pdf.anomaly_score.quantile(0.95))
    ).all()
    mean_scores = scored_pdf.groupby(scored_pdf.eval(unusual)).anomaly_score.mean()
    assert mean_scores[True] > mean_scores[False] + 0.1


def test_detector_agreement_matches_rule_and_forest_flags(spark, awkward_dir):
    forest_flags = dict(
        collect_rows(
            signals.isolation_forest_flags(spark, awkward_dir),
            "account_id",
            "anomaly_flag",
        )
    )
    labels = {
        (True, True): "both",
        (True, False): "rule_only",
        (False, True): "forest_only",
        (False, False): "neither",
    }
    expected = []
    for account_id, raw_rule_flag in collect_rows(
        scores.engagement_trend(spark, awkward_dir), "account_id", "anomaly_flag"
    ):
        rule_flag = bool(raw_rule_flag)
        forest_flag = forest_flags.get(account_id, False)
        expected.append(
            (
                account_id,
                rule_flag,
                account_id in forest_flags,
                forest_flag,
                labels[rule_flag, forest_flag],
            )
        )
    assert (
        collect_rows(signals.anomaly_detector_agreement(spark, awkward_dir)) == expected
    )


def build_design_matrix(pdf):
    return np.column_stack(
        [np.ones(len(pdf)), pdf[list(DIMENSION_SCORES)].to_numpy() / 100]
    )


def log_loss(pdf, coefficients):
    logits = build_design_matrix(pdf) @ coefficients
    return np.mean(np.logaddexp(0, logits) - pdf.renewed.to_numpy() * logits)


def fit_logistic_newton(pdf):
    x = build_design_matrix(pdf)
    coefficients = np.zeros(6)
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ coefficients))
        coefficients += np.linalg.lstsq(
            x.T * (p * (1 - p)) @ x, x.T @ (pdf.renewed.to_numpy() - p)
        )[0]
    return coefficients


def pairwise_auc(predictions, renewed):
    differences = np.subtract.outer(
        predictions[renewed].to_numpy(), predictions[~renewed].to_numpy()
    )
    return np.mean(np.sign(differences) + 1) / 2


@pytest.mark.parametrize("tables", ["typical_dir", "small_dir", "awkward_dir"])
def test_calibrated_weights_minimize_log_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labelled_pdf = outcomes.renewal_scores(spark, data_dir).toPandas()
    terms_pdf = outcomes.calibrate_weights(spark, data_dir).toPandas()
    assert list(terms_pdf.term) == [
        "intercept",
        "consumption",
        "deployment",
        "stability",
        "expansion",
        "trend",
    ]
    assert (
        log_loss(labelled_pdf, terms_pdf.coefficient.to_numpy())
        < log_loss(labelled_pdf, fit_logistic_newton(labelled_pdf)) + 1e-4
    )
    clipped_coefficients = terms_pdf.coefficient[1:].clip(lower=0)
    assert list(terms_pdf.new_weight[1:]) == pytest.approx(
        list(clipped_coefficients / clipped_coefficients.sum())
    )


def test_calibration_keeps_weights_without_positive_coefficients_and_requires_both_classes(
    spark,
):
    rows = [
        (f"A{n}", "2025-06-01", n < 50, 50.0, float(n), 1.0, 1.0, 1.0, 1.0)
        for n in range(100)
    ]
    terms = calibration.calibrate_weights(
        make_df(spark, LABELLED_SCHEMA, rows), Weights()
    ).collect()
    assert all(
        math.isfinite(term.coefficient) and term.new_weight == term.current_weight
        for term in terms
    )
    assert calibration.calibrate_weights(
        make_df(spark, LABELLED_SCHEMA, rows[:50]), Weights()
    ).isEmpty()


def test_backtest_trains_only_on_renewals_before_cutoff(spark, typical_dir):
    labelled_pdf = outcomes.renewal_scores(spark, typical_dir).toPandas()
    train_mask = labelled_pdf.renewal_date < outcomes.BACKTEST_CUT_OFF
    holdout_pdf = (
        outcomes.calibration_backtest(spark, typical_dir).toPandas().merge(labelled_pdf)
    )
    assert len(holdout_pdf) == (~train_mask).sum()
    expected = 1 / (
        1
        + np.exp(
            -build_design_matrix(holdout_pdf)
            @ fit_logistic_newton(labelled_pdf[train_mask])
        )
    )
    assert holdout_pdf.renewal_probability.to_numpy() == pytest.approx(
        expected, abs=0.01
    )
    assert holdout_pdf.model_auc.unique() == pytest.approx(
        [pairwise_auc(holdout_pdf.renewal_probability, holdout_pdf.renewed)]
    )
    assert holdout_pdf.score_auc.unique() == pytest.approx(
        [pairwise_auc(holdout_pdf.health_score, holdout_pdf.renewed)]
    )
    assert holdout_pdf.model_auc[0] > 0.65


def test_backtest_skips_model_when_training_data_has_one_class(spark):
    renewals = [
        ("A", "2025-06-01", True, 50.0),
        ("B", "2026-02-01", True, 70.0),
        ("C", "2026-02-01", False, 60.0),
    ]
    backtest_df = calibration.backtest(
        make_df(spark, LABELLED_SCHEMA, [(*row, *[1.0] * 5) for row in renewals]),
        day("2026-01-01"),
    )
    assert (
        collect_rows(backtest_df, "renewal_probability", "model_auc", "score_auc")
        == [(None, None, 1.0)] * 2
    )


def test_active_account_estimate_is_within_tolerance_at_high_cardinality(spark):
    usage_df = spark.range(600_000).selectExpr(
        "string(id % 250000) as account_id",
        "'P' as product_id",
        "date_add(date '2025-01-01', int(id / 2000)) as usage_date",
    )
    estimates = dict(
        collect_rows(
            sketches.active_accounts(usage_df, REPORTING_YEAR),
            "period_label",
            "active_accounts",
        )
    )
    assert (estimates["2025"], estimates["2025-01"]) == pytest.approx(
        (250_000, 62_000), rel=0.03
    )


@pytest.mark.parametrize("tables", ["typical_dir", "awkward_dir"])
def test_approx_percentiles_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    values = defaultdict(list)
    book_df = ScoringPlan(read_sources(spark, data_dir)).book
    for month, *metrics in collect_rows(
        book_df, "month_start", *sketches.PORTFOLIO_METRICS
    ):
        for metric, value in zip(sketches.PORTFOLIO_METRICS, metrics):
            if value is not None:
                values[month, metric].append(value)
    estimates = collect_rows(audits.approx_portfolio_percentiles(spark, data_dir))
    assert len(estimates) == 5 * len(values)
    for month, metric, percentile, count, estimate in estimates:
        low, high = np.percentile(
            values[month, metric],
            [percentile - 1, percentile + 1],
            method="inverted_cdf",
        )
        assert count == len(values[month, metric]) and low <= estimate <= high


def test_sampled_dates_are_distinct_uniform_independent_and_deterministic(spark):
    accounts_df = make_df(
        spark, "accounts", [(None,), *((f"A{n}",) for n in range(1500))]
    )
    sample = collect_rows(
        snapshots.sample_snapshot_dates(
            accounts_df, snapshots.sampled_days(REPORTING_YEAR)
        )
    )
    dates_by_account = defaultdict(list)
    for account_id, snapshot_number, snapshot_date in sample:
        dates_by_account[account_id].append(snapshot_date)
        assert snapshot_number == len(dates_by_account[account_id])
    assert len({tuple(dates) for dates in dates_by_account.values()}) == 1500
    assert all(
        len(dates) == 50 and dates == sorted(set(dates))
        for dates in dates_by_account.values()
    )
    counts_by_date = Counter(row[2] for row in sample)
    expected = 1500 * 50 / 365
    assert len(counts_by_date) == 365 and all(
        abs(count - expected) < 4 * math.sqrt(expected)
        for count in counts_by_date.values()
    )

    duplicated_df = accounts_df.union(accounts_df).repartition(3)
    assert (
        collect_rows(
            snapshots.sample_snapshot_dates(
                duplicated_df, snapshots.sampled_days(REPORTING_YEAR)
            )
        )
        == sample
    )
    assert (
        collect_rows(
            snapshots.sample_snapshot_dates(
                accounts_df, snapshots.sampled_days(REPORTING_YEAR, seed=1)
            )
        )
        != sample
    )
    with pytest.raises(ValueError, match="cannot draw"):
        snapshots.sampled_days(Period.month_of(day("2025-01-01")))
