"""Test the CLI commands in typical end-to-end workflows."""

import pytest

from account_pulse import read_sources
from account_pulse.cli import EXIT_CHECK_FAILED, main
from account_pulse.plans.publishing import ScoreStore
from account_pulse.sources.csv_files import write_csv
from tests.helpers import make_df, collect_rows, write_tables

TABLES = {
    "csm_reps": [("R", "Sam", "West", "Enterprise")],
    "accounts": [("A", "Acme", "Retail", "R")],
    "contracts": [("C", "A", "2024-01-01", "2025-12-31", 1000, 100)],
    "daily_usage_logs": [("L1", "A", "2025-01-05", 55), ("L2", "A", "2025-02-05", -1)],
}


def run(*args):
    return main([str(arg) for arg in args])


def test_checks_loads_and_scores_csv_files(spark, tmp_path, capsys):
    for table, df in (
        read_sources(spark, write_tables(tmp_path / "original", **TABLES))
        .by_name()
        .items()
    ):
        write_csv(df, str(tmp_path / "delivery"), table)
    assert (
        run("check-files", tmp_path / "delivery", tmp_path / "quality")
        == EXIT_CHECK_FAILED
    )
    assert run("score-files", tmp_path / "delivery", tmp_path / "csv") == 0
    assert '"account_scores_monthly": 12' in capsys.readouterr().out
    assert run("load-files", tmp_path / "delivery", tmp_path / "data") == 0
    assert (
        run("check-tables", tmp_path / "data", tmp_path / "quality")
        == EXIT_CHECK_FAILED
    )
    assert (
        run(
            "score",
            tmp_path / "data",
            tmp_path / "scores",
            "--period",
            "2024-11:2025-01",
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "scores" / "rep_scores_monthly")).count() == 3
    )


def test_publishes_scores_merges_late_usage_and_exports_dashboard(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    store_dir = tmp_path / "store"
    late_dir = tmp_path / "late"
    make_df(
        spark, "daily_usage_logs", [("L3", "A", "2025-01-06", 55, None, "2026-01-09")]
    ).write.parquet(str(late_dir))
    assert run("publish", data_dir, store_dir) == EXIT_CHECK_FAILED
    assert run("publish", data_dir, store_dir, "--drop-quarantined") == 0
    assert (
        run("merge-late", late_dir, store_dir)
        == run("merge-late", f"{late_dir}/", store_dir)
        == 0
    )
    published_df = ScoreStore(spark, str(store_dir)).account_scores()
    assert collect_rows(published_df, "month_start", "consumption_score")[0] == (
        "2025-01-01",
        100,
    )
    assert run("export", data_dir, store_dir, tmp_path / "site") == 0
    assert len(list(tmp_path.glob("site/*/month_start=*"))) == 36
    assert run("stream", "upsert", data_dir, late_dir, tmp_path / "stream") == 0
    assert spark.read.parquet(str(tmp_path / "stream" / "usage")).count() == 1


def test_report_applies_filters_from_cli_options(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    options = (
        "--month",
        "2025-01",
        "--region",
        "West",
        "--weights",
        "1,0,0,0,0",
        "--format",
        "csv",
    )
    assert (
        run(
            "report",
            "filter_leaderboard",
            data_dir,
            "--output-folder",
            tmp_path,
            *options,
        )
        == 0
    )
    report_df = spark.read.csv(str(tmp_path / "filter_leaderboard.csv"), header=True)
    assert collect_rows(report_df, "display_name", "health_score") == [("Sam", "50.0")]


def test_help_includes_report_descriptions(capsys):
    with pytest.raises(SystemExit):
        run("report", "--help")
    assert "renewal_precision: How reliably" in capsys.readouterr().out
