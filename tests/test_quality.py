"""Test every status of each data quality check and the outputs of a quality run."""

import json
from datetime import datetime

import pytest

from account_pulse import QualityRules, read_sources
from account_pulse.config import DEFAULT_RULES, REPORTING_YEAR
from account_pulse.operators import quality
from account_pulse.operators.verdicts import judge
from account_pulse.plans import quality_runs
from tests.helpers import make_df, make_sources, collect_rows

RUN_AT = datetime(2026, 1, 2, 3, 4, 5)

GHOST_PREFIX_USAGE_ROW = ("L2", "GHOST_1", "2024-03-01", 1)
UNKNOWN_ACCOUNT_USAGE_ROW = ("L3", "GHOSTLY", "2024-03-01", 1)
FUTURE_USAGE_ROW = ("L4", "A", "2026-01-01", 1)
NEGATIVE_USAGE_ROW = ("L5", "A", "2025-03-01", -1)


def make_sources_with_extra_rows(
    spark, usage=(), contracts=(), accounts=(), snapshots=()
):
    """Build baseline sources that pass every check and append the given rows."""
    return make_sources(
        spark,
        accounts=[("A",), *accounts],
        contracts=[("C1", "A", "2025-01-01", "2025-10-31", 100, 10), *contracts],
        daily_usage_logs=[("L1", "A", "2025-03-01", 5), *usage],
        health_snapshots=snapshots,
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ({}, {}),
        (
            {"usage": [GHOST_PREFIX_USAGE_ROW, GHOST_PREFIX_USAGE_ROW]},
            {quality.ORPHANED_USAGE_CHECK: ("FLAGGED", 2)},
        ),
        (
            {
                "usage": [
                    GHOST_PREFIX_USAGE_ROW,
                    GHOST_PREFIX_USAGE_ROW,
                    UNKNOWN_ACCOUNT_USAGE_ROW,
                ]
            },
            {quality.ORPHANED_USAGE_CHECK: ("FAIL", 1)},
        ),
        (
            {"contracts": [("C2", "A", "2025-04-01", "2025-10-31", 101)]},
            {quality.OVERLAPPING_CONTRACTS_CHECK: ("PASS", 1)},
        ),
        (
            {"contracts": [("C2", "A", "2025-04-01", "2025-10-31", 100)]},
            {quality.OVERLAPPING_CONTRACTS_CHECK: ("FAIL", 1)},
        ),
        ({"usage": [NEGATIVE_USAGE_ROW]}, {quality.NEGATIVE_USAGE_CHECK: ("FAIL", 1)}),
        (
            {"usage": [FUTURE_USAGE_ROW] * 200},
            {quality.FUTURE_USAGE_CHECK: ("FLAGGED", 200)},
        ),
        (
            {"usage": [FUTURE_USAGE_ROW] * 201},
            {quality.FUTURE_USAGE_CHECK: ("FAIL", 201)},
        ),
        (
            {"usage": [("L6", "A", "2025-11-01", 1)]},
            {quality.OUTSIDE_CONTRACT_CHECK: ("FLAGGED", 1)},
        ),
        (
            {
                "usage": [("L7",)],
                "contracts": [("C2",)],
                "accounts": [(None,)],
                "snapshots": [("Red",)],
            },
            {quality.NULL_ID_CHECK: ("FAIL", 4)},
        ),
    ],
)
def test_checks_report_expected_status_and_finding_count(spark, rows, expected):
    sources = make_sources_with_extra_rows(spark, **rows)
    findings = quality.find_usage_failures(sources, REPORTING_YEAR, DEFAULT_RULES)
    check_results = (
        judge(findings, sources, REPORTING_YEAR, DEFAULT_RULES)
        .as_table(spark)
        .collect()
    )
    actual = {row.test_name: (row.status, row.finding_count) for row in check_results}
    assert actual == dict.fromkeys(quality.CHECKS, ("PASS", 0)) | expected
    assert {row.safe_to_run for row in check_results} == {
        all(status != "FAIL" for status, _ in expected.values())
    }


def test_non_growing_and_unexplained_overlap_checks_compare_different_contracts(spark):
    contracts_df = make_df(
        spark,
        "contracts",
        [
            ("C1", "dips", "2025-01-01", "2025-12-31", 100),
            ("C2", "dips", "2025-04-01", "2025-12-31", 200),
            ("C3", "dips", "2025-07-01", "2025-12-31", 150),
            ("C4", "twins", "2025-01-01", "2025-12-31", 100),
            ("C5", "twins", "2025-01-01", "2025-12-31", 100),
        ],
    )
    non_growing_df = quality.find_non_growing_contracts(contracts_df, REPORTING_YEAR)
    assert collect_rows(non_growing_df, "contract_id", "prior_contract_arr") == [
        ("C3", 200)
    ]
    assert collect_rows(
        quality.find_unexplained_overlaps(contracts_df, REPORTING_YEAR), "contract_id"
    ) == [("C4",), ("C5",)]


def test_usage_in_gap_between_current_contracts_is_not_flagged(spark):
    sources = make_sources_with_extra_rows(
        spark,
        [("L6", "A", "2025-11-15", 1)],
        [("C2", "A", "2025-12-01", "2026-11-30", 200)],
    )
    assert quality.find_usage_outside_contract(
        sources.daily_usage_logs, sources.contracts, REPORTING_YEAR
    ).isEmpty()


def test_strict_clean_usage_is_idempotent(spark, awkward_dir):
    sources = read_sources(spark, awkward_dir)
    cleaned_df = quality.strict_clean_usage(
        sources.daily_usage_logs, sources.accounts, sources.contracts, REPORTING_YEAR
    )
    assert collect_rows(
        quality.strict_clean_usage(
            cleaned_df, sources.accounts, sources.contracts, REPORTING_YEAR
        )
    ) == collect_rows(cleaned_df)


def test_no_checks_fail_after_dropping_quarantined_rows(spark, awkward_dir, tmp_path):
    cleaned_sources = quality.drop_quarantined_rows(
        read_sources(spark, awkward_dir), REPORTING_YEAR
    )
    assert (
        quality_runs.run_quality_suite(
            cleaned_sources, str(tmp_path), RUN_AT
        ).verdicts.failed_checks
        == []
    )


def test_quality_suite_writes_log_and_report_and_overwrites_on_rerun(spark, tmp_path):
    orphaned_future_row = ("L9", "LOST_1", "2026-02-01", 1)
    rules = QualityRules(expected_orphan_prefix="LOST_", future_row_tolerance=0)
    run = quality_runs.run_quality_suite(
        make_sources_with_extra_rows(spark, [orphaned_future_row]),
        str(tmp_path),
        RUN_AT,
        rules=rules,
    )
    assert collect_rows(run.quarantine, "dq_test", "log_id") == [
        (quality.FUTURE_USAGE_CHECK, "L9"),
        (quality.ORPHANED_USAGE_CHECK, "L9"),
    ]
    assert all(
        part_file.read_text().startswith("dq_test,log_id,")
        for part_file in tmp_path.glob("quarantine_log.csv/*.csv")
    )
    report = json.loads((tmp_path / quality_runs.REPORT_FILE).read_text())
    assert report["run_timestamp"] == "2026-01-02T03:04:05"
    assert report["summary"] == {"pass": 4, "flagged": 1, "fail": 1}
    assert [result["test"] for result in report["tests"]] == list(quality.CHECKS)

    rerun = quality_runs.run_quality_suite(
        make_sources_with_extra_rows(spark), str(tmp_path), RUN_AT
    )
    assert rerun.quarantine.isEmpty()
    assert (
        json.loads((tmp_path / quality_runs.REPORT_FILE).read_text())["summary"]["pass"]
        == 6
    )


def test_assertions_store_each_failing_row_with_its_reason(spark, tmp_path):
    results_df = quality_runs.run_assertions(
        make_sources_with_extra_rows(
            spark, [GHOST_PREFIX_USAGE_ROW, NEGATIVE_USAGE_ROW], accounts=[(None,)]
        ),
        str(tmp_path),
    )
    assert collect_rows(
        results_df.where("not passed"), "test_name", "failing_rows"
    ) == [(quality.NEGATIVE_USAGE_CHECK, 1), (quality.NULL_ID_CHECK, 1)]
    failures_df = spark.read.parquet(str(tmp_path / quality_runs.FAILURES_TABLE))
    assert collect_rows(failures_df, "source_table", "record_id", "failure_reason") == [
        ("accounts", None, "The row has no account id"),
        ("daily_usage_logs", "L5", "The credits are negative"),
    ]
