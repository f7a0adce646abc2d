"""Evaluate data quality finding counts to determine each check's status and whether the sources are safe to score.

``FLAGGED`` marks findings that scoring can handle. Only ``FAIL`` makes the sources unsafe to score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from account_pulse.config import Period, QualityRules
from account_pulse.operators import quality
from account_pulse.operators.contracts import summarize_expansions
from account_pulse.operators.joins import union_all
from account_pulse.operators.quality import (
    FUTURE_USAGE_CHECK,
    NEGATIVE_USAGE_CHECK,
    NULL_ID_CHECK,
    ORPHANED_USAGE_CHECK,
    OUTSIDE_CONTRACT_CHECK,
    OVERLAPPING_CONTRACTS_CHECK,
)
from account_pulse.sources.tables import Sources, create_summary_df
from account_pulse.sources.workspace import checkpoint_eagerly

PASS = "PASS"
FLAGGED = "FLAGGED"
FAIL = "FAIL"

# Maximum number of unexpected account ids listed when the orphaned usage check fails.
MAX_REPORTED_IDS = 3


class CheckResult(NamedTuple):
    """The result of a single data quality check."""

    test_name: str
    status: str
    finding_count: int
    detail: str


@dataclass(frozen=True)
class CheckResults:
    """The results of all six data quality checks."""

    checks: tuple[CheckResult, ...]

    @property
    def failed_checks(self) -> list[str]:
        return [check.test_name for check in self.checks if check.status == FAIL]

    def summary(self) -> dict[str, int]:
        """Count the checks by status."""
        counts = Counter(check.status for check in self.checks)
        return {status.lower(): counts[status] for status in (PASS, FLAGGED, FAIL)}

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, each with the overall ``safe_to_run`` flag."""
        rows = [(*check, not self.failed_checks) for check in self.checks]
        schema = "test_name string, status string, finding_count bigint, detail string, safe_to_run boolean"
        return create_summary_df(spark, rows, schema)

    def gate(self, spark: SparkSession) -> DataFrame:
        """Return the :meth:`summary` counts and the ``safe_to_run`` flag as a single row."""
        row = (*self.summary().values(), not self.failed_checks)
        return create_summary_df(
            spark,
            [row],
            "passed bigint, flagged bigint, failed bigint, safe_to_run boolean",
        )

    def as_report(self, run_at: datetime) -> dict[str, Any]:
        """Return a JSON-serializable report of the run."""
        timestamp = run_at.isoformat()
        tests = [
            {
                "test": test,
                "status": status,
                "count": count,
                "detail": detail,
                "timestamp": timestamp,
            }
            for test, status, count, detail in self.checks
        ]
        return {"run_timestamp": timestamp, "summary": self.summary(), "tests": tests}


def judge(
    usage_failures: DataFrame, sources: Sources, period: Period, rules: QualityRules
) -> CheckResults:
    """Count the usage, contract and null id findings, and assign a status to each check."""
    failure_counts = _count_failures(usage_failures, sources, period)
    unexpected_counts = Counter()
    expected_counts = Counter()
    null_id_counts = Counter()
    totals = failure_counts.groupBy("test_name", "expected", "source_table").sum(
        "count"
    )
    for check, is_expected, table, count in totals.collect():
        (expected_counts if is_expected else unexpected_counts)[check] += count
        if check == NULL_ID_CHECK:
            null_id_counts[table] += count
    orphan_ids = (
        ", ".join(
            f"'{account_id}'"
            for account_id in _get_unexpected_orphan_ids(failure_counts)
        )
        if unexpected_counts[ORPHANED_USAGE_CHECK]
        else ""
    )
    null_id_summary = ", ".join(
        f"{count} in {table}" for table, count in sorted(null_id_counts.items())
    )
    tolerance = rules.future_row_tolerance
    failing_future_count = (
        unexpected_counts[FUTURE_USAGE_CHECK]
        if unexpected_counts[FUTURE_USAGE_CHECK] > tolerance
        else 0
    )
    # Possible outcomes per check, most severe first. The first with a nonzero count applies.
    outcomes = {
        ORPHANED_USAGE_CHECK: [
            (
                FAIL,
                unexpected_counts[ORPHANED_USAGE_CHECK],
                f"usage row(s) of unknown accounts that are not expected strays, such as {orphan_ids}",
            ),
            (
                FLAGGED,
                expected_counts[ORPHANED_USAGE_CHECK],
                "usage row(s) of expected stray accounts",
            ),
        ],
        OVERLAPPING_CONTRACTS_CHECK: [
            (
                FAIL,
                unexpected_counts[OVERLAPPING_CONTRACTS_CHECK],
                "account(s) with several current contracts but no expansion",
            ),
            (
                PASS,
                expected_counts[OVERLAPPING_CONTRACTS_CHECK],
                "account(s) with several current contracts; all expanded",
            ),
        ],
        NEGATIVE_USAGE_CHECK: [
            (
                FAIL,
                unexpected_counts[NEGATIVE_USAGE_CHECK],
                "usage row(s) with negative credits",
            )
        ],
        FUTURE_USAGE_CHECK: [
            (
                FAIL,
                failing_future_count,
                f"usage row(s) after {period.end}; only {tolerance} are tolerated",
            ),
            (
                FLAGGED,
                unexpected_counts[FUTURE_USAGE_CHECK],
                f"usage row(s) after {period.end}",
            ),
        ],
        OUTSIDE_CONTRACT_CHECK: [
            (
                FLAGGED,
                unexpected_counts[OUTSIDE_CONTRACT_CHECK],
                "usage row(s) outside their account's contracts",
            )
        ],
        NULL_ID_CHECK: [
            (
                FAIL,
                unexpected_counts[NULL_ID_CHECK],
                f"row(s) without an account id: {null_id_summary}",
            )
        ],
    }

    def evaluate_check(check: str) -> CheckResult:
        for status, count, description in outcomes[check]:
            if count:
                return CheckResult(check, status, count, f"{count} {description}.")
        return CheckResult(check, PASS, 0, "0 findings.")

    return CheckResults(tuple(map(evaluate_check, quality.CHECKS)))


def _count_failures(
    usage_failures: DataFrame, sources: Sources, period: Period
) -> DataFrame:
    """Count findings by check, source table and ``expected`` flag, and also by account for unexpected orphans."""
    multi_contract_accounts = summarize_expansions(sources.contracts, period).select(
        lit(OVERLAPPING_CONTRACTS_CHECK).alias("test_name"),
        col("expanded").alias("expected"),
    )
    usage_rows = usage_failures.withColumn("source_table", lit("daily_usage_logs"))
    failures = union_all(
        [usage_rows, multi_contract_accounts, quality.find_non_usage_null_ids(sources)]
    )
    unexpected_orphan_id = when(
        (col("test_name") == ORPHANED_USAGE_CHECK) & ~col("expected"), col("account_id")
    ).alias("stranger")
    return checkpoint_eagerly(
        failures.groupBy(
            "test_name", "expected", "source_table", unexpected_orphan_id
        ).count()
    )


def _get_unexpected_orphan_ids(failure_counts: DataFrame) -> list[str]:
    return [
        row.stranger
        for row in failure_counts.select("stranger")
        .dropna()
        .orderBy("stranger")
        .take(MAX_REPORTED_IDS)
    ]
