"""Tests that streaming results are unaffected by micro-batch boundaries and mid-batch failures."""

import os
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from account_pulse import ScoringPlan, read_sources
from account_pulse.config import REPORTING_YEAR
from account_pulse.operators import quality
from account_pulse.streaming.alerts import OverageAlertStream, InactiveAccountStream
from account_pulse.streaming.consumption import (
    DailyUsageStream,
    MonthlyConsumptionStream,
)
from account_pulse.streaming.intake import UsageUpsertStream, UsageValidationStream
from account_pulse.streaming.job import read_usage_stream
from tests.helpers import (
    day,
    make_df,
    make_sources,
    normalize_rows,
    crash_before_commit_marker,
    collect_rows,
)


@pytest.fixture
def sources(spark, awkward_dir):
    return read_sources(spark, awkward_dir)


@pytest.fixture
def log(sources):
    return sources.daily_usage_logs.collect()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows as one file and runs the job, optionally crashing once just before a commit."""
    landing_dir = str(tmp_path / "landing")

    def run_batch(job, rows, stop_once=False):
        make_df(spark, "daily_usage_logs", rows).coalesce(1).write.parquet(
            landing_dir, mode="append"
        )
        if stop_once:
            with crash_before_commit_marker("batch="), pytest.raises(
                StreamingQueryException
            ):
                job.catch_up(read_usage_stream(spark, landing_dir))
        job.catch_up(read_usage_stream(spark, landing_dir))
        return job.result()

    return run_batch


def run_in_four_batches(deliver, job, rows):
    batch_size = len(rows) // 4 + 1
    for batch_id in range(4):
        deliver(
            job,
            rows[batch_id * batch_size : (batch_id + 1) * batch_size],
            stop_once=batch_id == 2,
        )
    return collect_rows(job.result())


def filter_to_reporting_year(rows):
    return [
        row
        for row in rows
        if row.account_id is not None
        and row.usage_date
        and row.usage_date in REPORTING_YEAR
    ]


def test_monthly_consumption_stream_matches_batch_result(
    spark, deliver, folder, sources, log
):
    job = MonthlyConsumptionStream(spark, folder, sources)
    assert run_in_four_batches(deliver, job, log) == collect_rows(
        ScoringPlan(sources).monthly_consumption
    )


def test_validation_routes_every_row_exactly_once(spark, deliver, folder, sources, log):
    job = UsageValidationStream(spark, folder, sources)
    assert sum(
        row_count for _, _, row_count, _ in run_in_four_batches(deliver, job, log)
    ) == len(log)
    expected_clean_df = quality.strict_clean_usage(
        sources.daily_usage_logs, sources.accounts, sources.contracts, REPORTING_YEAR
    )
    assert collect_rows(job.clean.read()) == collect_rows(expected_clean_df)
    assert collect_rows(
        job.clean.read().union(job.quarantine.read().drop("outcome"))
    ) == normalize_rows(log)


def test_upsert_keeps_latest_version(spark, deliver, folder, sources, log):
    latest_by_id = {
        row.log_id: row for row in sorted(log, key=lambda row: row.received_at)
    }
    assert run_in_four_batches(
        deliver, UsageUpsertStream(spark, folder, sources), log
    ) == normalize_rows(latest_by_id.values())


def test_late_rows_are_aggregated_separately_and_retained(
    spark, deliver, folder, sources, log
):
    expected = defaultdict(lambda: [0, 0, 0, 0])
    late_rows = []
    for row in filter_to_reporting_year(log):
        is_late = row.received_at.date() > row.usage_date + timedelta(7)
        late_rows += [row] * is_late
        expected[row.account_id, row.usage_date][2 * is_late] += 1
        expected[row.account_id, row.usage_date][2 * is_late + 1] += (
            row.compute_credits_consumed or 0
        )
    job = DailyUsageStream(spark, folder, sources)
    assert run_in_four_batches(deliver, job, log) == normalize_rows(
        (*key, *sums) for key, sums in expected.items()
    )
    assert collect_rows(job.late_rows.read()) == normalize_rows(late_rows)


@pytest.mark.parametrize("order", ["received_at", "log_id"])
def test_overage_alerts_match_row_by_row_reference(
    spark, deliver, folder, sources, log, order
):
    commitments = {
        (row.account_id, row.month_start): row.committed_monthly_credits
        for row in ScoringPlan(sources).book.collect()
    }
    log = sorted(log, key=lambda row: row.received_at)
    totals, expected = defaultdict(Decimal), {}
    for received_at, rows in groupby(
        filter_to_reporting_year(log), key=lambda row: row.received_at
    ):
        for row in rows:
            totals[row.account_id, row.usage_date.replace(day=1)] += (
                row.compute_credits_consumed or 0
            )
        for key, running_total in totals.items():
            if running_total > Decimal("1.2") * (commitments.get(key) or 0) > 0:
                expected.setdefault(
                    key, (*key, commitments[key], received_at, running_total)
                )
    job = OverageAlertStream(spark, folder, sources)
    assert expected
    assert run_in_four_batches(
        deliver, job, sorted(log, key=lambda row: row[order])
    ) == normalize_rows(expected.values())


def test_rows_with_same_timestamp_are_aggregated_across_batches(spark, deliver, folder):
    account_ids = ("raised", "refunded at once", "refunded later")
    contract_rows = [
        (account, account, "2025-01-01", "2025-01-31", 1000, 100)
        for account in account_ids
    ]
    sources = make_sources(
        spark, accounts=[(account,) for account in account_ids], contracts=contract_rows
    )
    job = OverageAlertStream(spark, folder, sources)

    def make_row(account, credits, hour):
        return "L", account, "2025-01-05", credits, None, f"2025-01-06T{hour}:00"

    assert (
        deliver(job, [make_row(account, 121, 10) for account in account_ids]).count()
        == 3
    )
    alerts_df = deliver(
        job,
        [
            make_row("raised", 4, 10),
            make_row("refunded at once", -1, 10),
            make_row("refunded later", -50, 11),
        ],
    )
    assert collect_rows(alerts_df, "account_id", "credits_at_alert") == [
        ("raised", 125),
        ("refunded later", 121),
    ]


def test_out_of_order_row_corrects_alert_timestamp(spark, deliver, folder):
    sources = make_sources(
        spark,
        accounts=[("A",)],
        contracts=[("C", "A", "2025-01-01", "2025-01-31", 1000, 100)],
    )
    job = OverageAlertStream(spark, folder, sources)

    def ingest_and_collect_alerts(credits, received_at):
        return collect_rows(
            deliver(job, [("L", "A", "2025-01-05", credits, None, received_at)]),
            "alert_at",
            "credits_at_alert",
        )

    assert ingest_and_collect_alerts(100, "2025-01-09") == []
    assert ingest_and_collect_alerts(30, "2025-01-06") == [("2025-01-09 00:00:00", 130)]
    assert ingest_and_collect_alerts(-20, "2025-01-08") == []
    assert ingest_and_collect_alerts(95, "2025-01-07") == [("2025-01-07 00:00:00", 125)]


def test_overage_batch_reads_only_affected_month_partitions(spark, deliver, folder):
    sources = make_sources(
        spark,
        accounts=[("A",)],
        contracts=[("C", "A", "2025-01-01", "2025-02-28", 1000, 100)],
    )
    job = OverageAlertStream(spark, folder, sources)
    deliver(
        job,
        [
            ("L", "A", usage_date, 100, None, "2025-03-01")
            for usage_date in ("2025-01-05", "2025-02-05")
        ],
    )
    # Corrupt the January partition files so that the stream fails if it reads any of them.
    january_files = list(Path(folder).glob("*/batch=0/month_start=2025-01-01/part-*"))
    assert len(january_files) == 2 and all(
        path.write_bytes(b"unreadable") for path in january_files
    )
    alerts_df = deliver(job, [("L", "A", "2025-02-06", 30, None, "2025-02-07")])
    assert collect_rows(
        alerts_df.where("month_start = '2025-02-01'"), "credits_at_alert"
    ) == [(130,)]


def test_restart_rewrites_commitments_only_if_contracts_changed(spark, deliver, folder):
    def restart(commitment, rows):
        contract_rows = [("C", "A", "2025-01-01", "2025-01-31", 1000, commitment)]
        job = OverageAlertStream(
            spark,
            folder,
            make_sources(spark, accounts=[("A",)], contracts=contract_rows),
        )
        return collect_rows(deliver(job, rows), "committed_monthly_credits"), set(
            Path(folder).glob("commitments/*/part-*")
        )

    _, original_files = restart(100, [])
    assert original_files and restart(
        100, [("L", "A", "2025-01-05", 70, None, "2025-01-06")]
    ) == ([], original_files)
    alerts, rewritten_files = restart(
        50, [("L", "A", "2025-01-06", 1, None, "2025-01-07")]
    )
    assert alerts == [(50,)] and rewritten_files.isdisjoint(original_files)


def test_inactivity_periods_match_day_by_day_reference(
    spark, deliver, folder, sources, log
):
    active_days = {
        (row.account_id, row.usage_date)
        for row in log
        if (row.compute_credits_consumed or 0) > 0
    }
    year_dates = [REPORTING_YEAR.start + timedelta(offset) for offset in range(365)]
    expected = []
    for account in {row.account_id for row in sources.accounts.collect()} - {None}:
        for is_active, streak in groupby(
            year_dates, key=lambda usage_date: (account, usage_date) in active_days
        ):
            days = list(streak)
            if not is_active and days[0] > year_dates[0] and len(days) >= 30:
                expected.append(
                    (account, days[0], days[-1], len(days), days[-1] < year_dates[-1])
                )
    assert run_in_four_batches(
        deliver, InactiveAccountStream(spark, folder, sources), log
    ) == normalize_rows(expected)


def test_late_row_retracts_inactivity_period(spark, deliver, folder):
    job = InactiveAccountStream(spark, folder, make_sources(spark, accounts=[("A",)]))
    assert collect_rows(deliver(job, [("L1", "A", "2025-12-01", 1)])) == [
        ("A", "2025-12-02", "2025-12-31", 30, False)
    ]
    assert deliver(job, [("L2", "A", "2025-12-15", 1)]).isEmpty()


def test_account_is_inactive_from_thirtieth_idle_day_until_usage_resumes(
    spark, deliver, folder
):
    job = InactiveAccountStream(spark, folder, make_sources(spark, accounts=[("A",)]))
    deliver(job, [("L1", "A", "2025-03-01", 1), ("L2", "A", "2025-05-01", 1)])
    inactive_accounts = [
        collect_rows(job.dark_on(day(date_str)))
        for date_str in ("2025-03-30", "2025-03-31", "2025-05-01")
    ]
    assert inactive_accounts == [[], [("A", "2025-03-02", 30)], []]


def test_backfill_file_with_old_modification_time_is_processed(
    spark, deliver, folder, sources, tmp_path
):
    job = UsageUpsertStream(spark, folder, sources)
    deliver(job, [("L1", "A", "2025-03-01", 1, None, "2025-03-02")])
    backfill_dir = tmp_path / "landing" / "backfill"
    make_df(
        spark, "daily_usage_logs", [("L2", "A", "2025-01-01", 1, None, "2025-01-02")]
    ).write.parquet(str(backfill_dir))
    for path in backfill_dir.iterdir():
        os.utime(path, (10**9, 10**9))
    assert collect_rows(deliver(job, []), "log_id") == [("L1",), ("L2",)]


def test_stream_stays_active_and_processes_one_file_per_trigger(
    spark, folder, sources, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    sources.daily_usage_logs.repartition(3, col("log_id")).write.parquet(landing_dir)
    job = MonthlyConsumptionStream(spark, folder, sources)
    query = job.start(
        read_usage_stream(spark, landing_dir, files_per_batch=1), interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and job.totals.live_batches()[-1] == 2
    finally:
        query.stop()
    assert collect_rows(job.result()) == collect_rows(
        ScoringPlan(sources).monthly_consumption
    )
