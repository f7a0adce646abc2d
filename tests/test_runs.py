"""Test the jobs that persist scores: reruns, crash recovery, the quality gate and late-arriving usage."""

import json
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from account_pulse import ScoringConfig, ScoringPlan, Weights, read_sources
from account_pulse.plans import dashboard_export, file_run, warehouse_run
from account_pulse.plans.publishing import (
    QualityGateError,
    ScoreStore,
    attempt_gated_scoring,
    refresh_scores,
    run_gated_scoring,
)
from account_pulse.queries import dashboard
from account_pulse.sources.csv_files import write_csv
from tests.helpers import (
    SimulatedCrash,
    assert_tables_equal,
    day,
    get_executed_plan,
    make_df,
    make_sources,
    crash_before_commit_marker,
    collect_rows,
    write_tables,
)

RUN_AT = datetime(2026, 1, 3)

SINGLE_ACCOUNT_TABLES = {
    "csm_reps": [("R",)],
    "accounts": [("A", None, None, "R")],
    "contracts": [("C", "A", "2025-01-01", "2025-12-31", 1000, 100)],
    "daily_usage_logs": [("L1", "A", "2025-01-05", 50), ("L2", "A", "2025-02-05", 50)],
}
HALF_YEAR_CONTRACTS = [("C", "A", "2025-01-01", "2025-06-30", 1000, 100)]


@pytest.fixture(params=["static", "dynamic"])
def any_overwrite_mode(request, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": request.param})


def list_part_files(directory):
    return {path.relative_to(directory) for path in directory.rglob("part-*")}


def test_warehouse_run_resumes_after_last_completed_stage(spark, small_dir, tmp_path):
    with crash_before_commit_marker("dimension_scores"), pytest.raises(SimulatedCrash):
        warehouse_run.run_warehouse_scoring(spark, small_dir, str(tmp_path))
    files_before_resume = list_part_files(tmp_path)

    stored_tables = warehouse_run.run_warehouse_scoring(spark, small_dir, str(tmp_path))
    reused_stages = {
        path.parts[0] for path in files_before_resume & list_part_files(tmp_path)
    }
    assert reused_stages == {
        "active_contracts_monthly",
        "monthly_consumption",
        "engagement_trend",
    }
    for table, expected_df in (
        ScoringPlan(read_sources(spark, small_dir)).stages().items()
    ):
        assert collect_rows(stored_tables[table]) == collect_rows(expected_df)


def test_rerun_with_changed_sources_or_config_leaves_no_stale_rows(
    spark, any_overwrite_mode, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **SINGLE_ACCOUNT_TABLES)
    output_dir = str(tmp_path / "output")
    assert (
        warehouse_run.run_warehouse_scoring(spark, data_dir, output_dir)[
            "rep_scores_monthly"
        ].count()
        == 12
    )
    write_tables(
        tmp_path / "data", **{**SINGLE_ACCOUNT_TABLES, "contracts": HALF_YEAR_CONTRACTS}
    )
    assert (
        warehouse_run.run_warehouse_scoring(spark, data_dir, output_dir)[
            "rep_scores_monthly"
        ].count()
        == 6
    )
    stability_only_config = ScoringConfig(weights=Weights(0, 0, 1, 0, 0))
    rep_scores_df = warehouse_run.run_warehouse_scoring(
        spark, data_dir, output_dir, stability_only_config
    )["rep_scores_monthly"]
    assert collect_rows(rep_scores_df, "health_score") == [(50,)] * 6


def test_stored_score_views_prune_partitions_and_match_recomputed_views(
    spark, small_dir, tmp_path
):
    warehouse_run.run_warehouse_scoring(spark, small_dir, str(tmp_path))
    for view in (
        dashboard.account_detail,
        dashboard.rep_leaderboard,
        dashboard.portfolio_by_status,
    ):
        stored_df = view(
            spark, small_dir, month=day("2025-06-01"), scores_folder=str(tmp_path)
        )
        assert_tables_equal(
            stored_df.toArrow(),
            view(spark, small_dir, month=day("2025-06-01")).toArrow(),
        )
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2025-06-01", get_executed_plan(stored_df)
    )


def test_file_run_matches_scoring_plan_and_overwrites_on_rerun(
    spark, small_dir, tmp_path
):
    sources = read_sources(spark, small_dir)
    input_dir = str(tmp_path / "delivery")
    output_dir = tmp_path / "output"
    for table, df in sources.by_name().items():
        write_csv(df, input_dir, table)
    file_run.run_file_scoring(spark, input_dir, str(output_dir), ScoringConfig())
    run = file_run.run_file_scoring(spark, input_dir, str(output_dir))

    plan = ScoringPlan(sources, file_run.FILE_RUN_CONFIG)
    expected = collect_rows(plan.book, *run.account_scores.columns)
    assert collect_rows(run.account_scores) == expected
    assert collect_rows(run.rep_scores) == collect_rows(plan.rep_scores)
    report = json.loads((output_dir / file_run.REPORT_FILE).read_text())
    assert report["row_counts"]["daily_usage_logs"] == sources.daily_usage_logs.count()
    assert sum(share["account_months"] for share in report["status_shares"]) == len(
        expected
    )
    assert report["profile"]["max_account_score"] == max(row[2] for row in expected)


def test_quality_gate_blocks_scoring_and_reports_failed_check(spark, tmp_path):
    store = ScoreStore(spark, str(tmp_path))
    flagged_tables = {
        **SINGLE_ACCOUNT_TABLES,
        "daily_usage_logs": [("L", "GHOST_1", "2025-01-05", 1)],
    }
    failing_tables = {
        **SINGLE_ACCOUNT_TABLES,
        "daily_usage_logs": [("L", "A", "2025-01-05", -1)],
        "contracts": HALF_YEAR_CONTRACTS,
    }

    assert (
        run_gated_scoring(
            make_sources(spark, **flagged_tables), str(tmp_path), RUN_AT
        ).report["summary"]["flagged"]
        == 2
    )
    published_scores = collect_rows(store.account_scores()), collect_rows(
        store.rep_scores()
    )
    with pytest.raises(
        QualityGateError, match="negative_consumption_check"
    ) as exc_info:
        run_gated_scoring(make_sources(spark, **failing_tables), str(tmp_path), RUN_AT)
    assert collect_rows(exc_info.value.run.quarantine, "compute_credits_consumed") == [
        (-1,)
    ]
    assert (
        collect_rows(store.account_scores()),
        collect_rows(store.rep_scores()),
    ) == published_scores


def test_gated_scoring_attempt_returns_summary_on_success_and_failure(spark, tmp_path):
    def attempt_scoring(**overrides):
        sources = make_sources(
            spark, **{**SINGLE_ACCOUNT_TABLES, "daily_usage_logs": [], **overrides}
        )
        return collect_rows(attempt_gated_scoring(sources, str(tmp_path), RUN_AT))

    assert attempt_scoring(accounts=[(None,)]) == [(5, 0, 1, False, 0, 0, 0)]
    assert attempt_scoring() == [(6, 0, 0, True, 12, 12, 12 * 27.5)]


def test_refresh_returns_previous_and_current_scores(spark, tmp_path):
    contracts = [(name, name, "2025-01-01", "2025-02-28", 1000, 100) for name in "AB"]
    store = ScoreStore(spark, str(tmp_path))
    store.publish(make_sources(spark, accounts=[("A",), ("B",)], contracts=contracts))
    late_usage_df = make_df(
        spark,
        "daily_usage_logs",
        [("L1", "A", "2025-12-31", 1), ("L2", "B", "2026-01-01", 1)],
    )
    actual = collect_rows(
        refresh_scores(store, "late", late_usage_df),
        "account_id",
        "previous_score",
        "health_score",
        "refreshed",
    )
    assert actual == [("A", 27.5, 20, True)] * 2 + [("B", 27.5, 27.5, False)] * 2


def test_release_is_published_atomically(spark, tmp_path):
    store = ScoreStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        store.account_scores()
    store.publish(make_sources(spark, **SINGLE_ACCOUNT_TABLES))
    half_year_sources = make_sources(
        spark, **{**SINGLE_ACCOUNT_TABLES, "contracts": HALF_YEAR_CONTRACTS}
    )
    with crash_before_commit_marker("rep_scores_monthly"), pytest.raises(
        SimulatedCrash
    ):
        store.publish(half_year_sources)
    assert (store.account_scores().count(), store.rep_scores().count()) == (12, 12)
    store.publish(half_year_sources)
    assert (store.account_scores().count(), store.rep_scores().count()) == (6, 6)
    assert store.account_scores(release=0).count() == 12


@pytest.mark.parametrize(
    "trend_method, stop_at",
    [("monthly", "releases"), ("daily", "account_scores_monthly")],
)
def test_late_usage_merge_matches_full_recompute_after_crash_and_replay(
    spark, awkward_dir, tmp_path, trend_method, stop_at
):
    config = ScoringConfig(trend=trend_method)
    sources = read_sources(spark, awkward_dir)
    bucket = pmod(xxhash64("log_id"), lit(40))
    first_batch_df, second_batch_df = (
        sources.daily_usage_logs.where(bucket == n) for n in (0, 1)
    )
    store = ScoreStore(spark, str(tmp_path))
    store.publish(
        sources.replace(daily_usage_logs=sources.daily_usage_logs.where(bucket > 1)),
        config,
    )

    with crash_before_commit_marker(stop_at), pytest.raises(SimulatedCrash):
        store.merge_late_usage("first", first_batch_df, config)
    for batch_name, batch_df in (
        ("first", first_batch_df),
        ("second", second_batch_df),
        ("first", first_batch_df),
    ):
        store.merge_late_usage(batch_name, batch_df, config)

    full_plan = ScoringPlan(sources, config)
    assert len(store.releases()) == 3
    assert collect_rows(store.account_scores()) == collect_rows(
        full_plan.account_scores
    )
    assert collect_rows(store.rep_scores()) == collect_rows(full_plan.rep_scores)


def get_january_consumption_ratio(store):
    return collect_rows(store.account_scores(), "month_start", "consumption_ratio")[0][
        1
    ]


def make_late_usage_df(spark, credits):
    return make_df(spark, "daily_usage_logs", [("L9", "A", "2025-01-06", credits)])


def test_distinct_batches_with_same_name_accumulate_until_next_full_run(
    spark, tmp_path
):
    store = ScoreStore(spark, str(tmp_path))
    sources = make_sources(spark, **SINGLE_ACCOUNT_TABLES)
    store.publish(sources)
    releases = [
        store.merge_late_usage("daily", make_late_usage_df(spark, credits))
        for credits in (10, 20, 10)
    ]
    assert [release.number for release in releases] == [1, 2, 1]
    assert get_january_consumption_ratio(store) == 0.8
    store.publish(sources)
    store.merge_late_usage("daily", make_late_usage_df(spark, 10))
    assert get_january_consumption_ratio(store) == 0.6


def test_late_files_are_merged_once_and_modified_files_are_rejected(spark, tmp_path):
    store = ScoreStore(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "drop folder"
    store.publish(make_sources(spark, **SINGLE_ACCOUNT_TABLES))
    landing_dir.mkdir()
    for file_stem, credits, expected_ratio in (
        ("monday", 10, 0.6),
        ("tuesday [1] 100%", 10, 0.7),
    ):
        pq.write_table(
            make_late_usage_df(spark, credits).toArrow(),
            landing_dir / f"{file_stem}.parquet",
        )
        assert store.merge_late_files(str(landing_dir)) and not store.merge_late_files(
            f"{landing_dir}/"
        )
        assert get_january_consumption_ratio(store) == expected_ratio
    pq.write_table(
        make_late_usage_df(spark, 30).toArrow(), landing_dir / "monday.parquet"
    )
    with pytest.raises(ValueError, match="monday.parquet has changed"):
        store.merge_late_files(str(landing_dir))
    store.publish(make_sources(spark, **SINGLE_ACCOUNT_TABLES))
    assert (
        store.merge_late_files(str(landing_dir / "monday.parquet"))
        and get_january_consumption_ratio(store) == 0.8
    )


def test_late_usage_merge_rejects_mismatched_config(spark, tmp_path):
    store = ScoreStore(spark, str(tmp_path))
    store.publish(make_sources(spark, **SINGLE_ACCOUNT_TABLES))
    with pytest.raises(ValueError, match="same settings"):
        store.merge_late_usage(
            "late", make_df(spark, "daily_usage_logs"), ScoringConfig(trend="daily")
        )


def test_export_sorts_records_keeps_nulls_and_drops_stale_partitions_on_rerun(
    spark, any_overwrite_mode, tmp_path
):
    # Use a synthetic company name that exercises JSON escaping.
    company_name = 'The "Quoted"\nCompany \\ 商会'
    account_ids = [f"A{n:02}" for n in range(30)]

    def run_export(end_date):
        contracts = [
            (f"C{account_id}", account_id, "2025-01-01", end_date, 1000, 100)
            for account_id in account_ids
        ]
        sources = make_sources(
            spark,
            csm_reps=[("R",)],
            accounts=[
                (account_id, company_name, None, "R") for account_id in account_ids
            ],
            contracts=contracts,
        )
        dashboard_export.score_and_export(sources, str(tmp_path))

    run_export("2025-12-31")
    run_export("2025-01-31")
    assert sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/month_start=*")
    ) == [
        f"{view}/month_start=2025-01-01"
        for view in ("account_detail", "portfolio_by_status", "rep_leaderboard")
    ]
    part_files = sorted(tmp_path.glob("account_detail/*/part-*"))
    records = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]
    assert [
        (record["account_id"], record["company_name"], record["industry"])
        for record in records
    ] == [(account_id, company_name, None) for account_id in account_ids]
