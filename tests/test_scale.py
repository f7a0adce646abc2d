"""Scalability tests for large, skewed tables: hot key distribution, single scans and scan pruning."""

import re
from collections import Counter
from decimal import Decimal
from itertools import accumulate
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from account_pulse import ScoringPlan, read_sources
from account_pulse.config import DEFAULT_RULES, REPORTING_YEAR
from account_pulse.operators import alerts, joins, keys, quality, ranking
from account_pulse.operators.partitioning import repartition_small_scan
from account_pulse.queries import catalog
from account_pulse.sources.batch_tables import LatestRecordTable
from account_pulse.streaming.intake import UsageUpsertStream
from tests.helpers import (
    get_executed_plan,
    make_df,
    make_sources,
    count_shuffle_records,
    collect_stage_metrics,
    collect_rows,
)


def make_skewed_facts_df(spark, hot_key):
    """Build 60,000 rows in 24 partitions, half of which are duplicates with the hot key."""
    key = when(col("id") % 2 == 0, lit(hot_key).cast("string")).otherwise(
        (col("id") % 3000).cast("string")
    )
    return spark.range(60_000, numPartitions=24).select(
        key.alias("account_id"), lit(1).alias("day")
    )


def make_lookup_df(spark):
    return make_df(
        spark,
        "account_id string, note int",
        [("hot", -1), *((str(n), n) for n in range(2000))],
    )


def join_by_account(facts_df, lookup_df, how):
    return joins.join_facts(facts_df, lookup_df, how, spread_by="day")


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), *df.columns).collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["hot", "unknown", None])
def test_salted_join_matches_unsalted_join(spark, at_scale, how, hot_key):
    facts_df = make_skewed_facts_df(spark, hot_key)
    lookup_df = make_lookup_df(spark)
    assert collect_rows(join_by_account(facts_df, lookup_df, how)) == collect_rows(
        facts_df.join(lookup_df, "account_id", how)
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_salted_join_reduces_skew(spark, at_scale, hot_key):
    facts_df = make_skewed_facts_df(spark, hot_key)
    lookup_df = make_lookup_df(spark)
    assert largest_task_share(facts_df.join(lookup_df, "account_id", "left")) > 0.5
    assert largest_task_share(join_by_account(facts_df, lookup_df, "left")) < 0.25


def test_salted_join_reduces_skew_for_single_partition_input(spark, at_scale):
    facts_df = spark.range(20_000, numPartitions=1).select(
        lit("hot").alias("account_id"), col("id").alias("day")
    )
    assert (
        largest_task_share(join_by_account(facts_df, make_lookup_df(spark), "left"))
        < 0.3
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    def get_join_plan():
        return get_executed_plan(
            join_by_account(
                make_skewed_facts_df(spark, "hot"), make_lookup_df(spark), "left"
            )
        )

    assert "_salt" not in get_join_plan()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert "_salt" in get_join_plan()


def test_running_total_spans_range_partitions_and_splits_skewed_group(spark, at_scale):
    rng = Random(3)
    rows = [
        (rng.choice(["hot", "hot", None, f"g{n % 90}"]), n, rng.randint(-5, 9))
        for n in range(6000)
    ]
    totals_df = ranking.running_total(
        make_df(spark, "team string, n int, w int", rows),
        "so_far",
        col("w"),
        ["n"],
        ["team"],
    )
    expected = {}
    for team in {row[0] for row in rows}:
        team_rows = [row for row in rows if row[0] == team]
        expected.update(
            zip((n for _, n, _ in team_rows), accumulate(w for _, _, w in team_rows))
        )
    assert dict(collect_rows(totals_df, "n", "so_far")) == expected
    assert largest_task_share(totals_df.where("team = 'hot'")) < 0.35
    assert largest_task_share(totals_df) < 0.18


def test_previous_row_is_found_across_range_partitions(spark, at_scale):
    df = make_df(
        spark,
        "team string, n int",
        [(["hot", "hot", None][n % 3], n) for n in range(900)],
    )
    actual = collect_rows(
        ranking.with_previous_row(df, ["n"], ["team"]), "n", "previous.n"
    )
    assert actual == [
        (n, previous if (previous := n - [2, 1, 3][n % 3]) >= 0 else None)
        for n in range(900)
    ]


@pytest.mark.parametrize("fraction", ["0", "0.5", "0.95", "1"])
def test_percentiles_are_exact_with_ties_and_nulls(spark, at_scale, fraction):
    rng = Random(5)
    groups = {
        "ties": [float(rng.randint(0, 3)) for _ in range(500)],
        None: [rng.random() for _ in range(400)],
        "one": [7.0],
    }
    df = make_df(
        spark,
        "team string, v double",
        [(team, v) for team, values in groups.items() for v in [*values, None]],
    )
    actual = dict(
        collect_rows(
            ranking.compute_exact_percentile(df, "v", Decimal(fraction), "p", ["team"])
        )
    )
    assert actual == pytest.approx(
        {team: np.quantile(values, float(fraction)) for team, values in groups.items()}
    )


@pytest.mark.parametrize(
    "forward, expected",
    [
        (False, [None, "early", "early", "late"]),
        (True, ["early", "early", "late", None]),
    ],
)
def test_as_of_join_includes_exact_matches(spark, forward, expected):
    left_df = make_df(
        spark,
        "account_id string, asked int",
        [("A", 1), ("A", 2), ("A", 3), ("A", 9), ("B", 10)],
    )
    history_df = make_df(
        spark,
        "account_id string, since int, note string",
        [("A", 2, "early"), ("A", 5, "late"), ("C", 1, "other")],
    )
    matched = collect_rows(
        joins.join_as_of(left_df, history_df, "asked", "since", forward),
        "asked",
        "note",
    )
    assert [note for _, note in matched] == [*expected, None]


def test_scan_is_repartitioned_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism + 1)
    assert repartition_small_scan(partitioned_df, "id") is partitioned_df
    assert (
        repartition_small_scan(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )


def assert_one_narrow_usage_scan(df):
    plan = get_executed_plan(df)
    assert re.findall(
        r"FileScan parquet \[[^]]*usage_date[^]]*]", re.sub(r"#\d+", "", plan)
    ) == ["FileScan parquet [account_id,usage_date,compute_credits_consumed]"]
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_all_usage_checks_are_counted_in_one_scan(
    spark, settings, small_dir, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    failures_df = quality.find_usage_failures(
        read_sources(spark, small_dir), REPORTING_YEAR, DEFAULT_RULES
    )
    assert_one_narrow_usage_scan(failures_df.groupBy("test_name", "expected").count())


@pytest.mark.parametrize(
    "name",
    [
        "dq_orphaned_usage",
        "dq_usage_outside_contract",
        "dq_verdicts",
        "dq_fault_report",
    ],
)
def test_quality_checks_do_not_shuffle_usage_when_accounts_exceed_broadcast_limit(
    spark, monkeypatch, typical_dir, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 14_000)
    sources = read_sources(spark, typical_dir)
    assert not joins.fits_broadcast(
        joins.get_distinct_account_ids(sources.accounts).withColumn("listed", lit(True))
    )
    shuffled_records = count_shuffle_records(
        spark, lambda: catalog.get_reports()[name](spark, typical_dir).collect()
    )
    assert 0 < shuffled_records < sources.daily_usage_logs.count() / 10


def test_single_month_rep_scores_scan_usage_once(spark, small_dir):
    plan = ScoringPlan(read_sources(spark, small_dir), month=REPORTING_YEAR.last_month)
    assert_one_narrow_usage_scan(plan.rep_scores)


def test_period_and_month_filters_are_pushed_down(spark, settings, small_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(catalog.get_reports()["portfolio_kpis"](spark, small_dir))
    assert "GreaterThanOrEqual(usage_date,2025-01-01)" in plan
    assert "GreaterThanOrEqual(snapshot_date,2025-12-01)" in plan


def run_initial_monitor_batch(spark, committed=(1000, 1000)):
    """Return the overage state after one batch for two accounts, each with 3,000 one-credit rows, three per second."""
    batch_df = spark.range(6000, numPartitions=4).selectExpr(
        "string(id % 2) AS account_id",
        "timestampadd(SECOND, id % 2000 DIV 2, timestamp_ntz'2025-01-02') AS received_at",
        "CAST(1 AS decimal(18,2)) AS compute_credits_consumed",
        "date'2025-01-01' AS month_start",
    )
    commitment_rows = [
        (account, "2025-01-01", credits) for account, credits in zip("01", committed)
    ]
    commitments_df = make_df(
        spark,
        "account_id string, month_start date, committed_monthly_credits long",
        commitment_rows,
    )
    state_df = alerts.update_overage_state(
        alerts.create_empty_overage_state(spark), batch_df, commitments_df, lambda: None
    )
    return collect_rows(
        state_df, "account_id", "credits", "alert_at", "credits_at_alert"
    )


def test_overage_rows_are_shuffled_once(spark):
    assert (
        6000
        <= count_shuffle_records(spark, lambda: run_initial_monitor_batch(spark))
        < 6500
    )


def test_non_overage_months_are_not_shuffled_when_overages_exceed_broadcast_limit(
    spark, at_scale
):
    assert (
        6000
        <= count_shuffle_records(
            spark, lambda: run_initial_monitor_batch(spark, committed=(1000, 9000))
        )
        < 6500
    )


@pytest.mark.parametrize("window_rows, spread", [(3000, False), (2999, True)])
def test_range_partitioning_applies_only_above_window_limit_and_preserves_alerts(
    spark, at_scale, monkeypatch, window_rows, spread
):
    monkeypatch.setattr(alerts, "MAX_WINDOW_ROWS", window_rows)
    with patch.object(
        alerts, "running_total", wraps=ranking.running_total
    ) as running_total_spy:
        assert run_initial_monitor_batch(spark) == [
            (account, 3000, "2025-01-02 00:06:40", 1203) for account in "01"
        ]
    assert running_total_spy.called == spread


def test_upsert_shuffles_only_keys_for_non_duplicate_rows(spark, tmp_path):
    job = UsageUpsertStream(spark, str(tmp_path), make_sources(spark))

    def upsert_three_batches():
        for batch_id in range(3):
            ids_df = spark.range(
                batch_id * 10_000, batch_id * 10_000 + 10_010, numPartitions=2
            )
            columns = (
                "string(id) AS log_id",
                "sha2(string(id), 512) AS product_id",
                f"{batch_id} AS received_at",
            )
            job.store(ids_df.selectExpr(*columns), batch_id)

    shuffled_bytes = sum(
        stage.shuffleWriteBytes()
        for stage in collect_stage_metrics(spark, upsert_three_batches)
    )
    assert collect_rows(job.result().groupBy("received_at").count()) == [
        (0, 10_000),
        (1, 10_000),
        (2, 10_010),
    ]
    assert job.usage.live_batches() == [2]
    assert shuffled_bytes < 30_000 * 128 / 4


@pytest.mark.parametrize("words", [1, keys.BITMAP_WORDS])
def test_deduplication_keeps_latest_version_regardless_of_bitmap_saturation(
    spark, monkeypatch, tmp_path, words
):
    monkeypatch.setattr(keys, "BITMAP_WORDS", words)
    versions = [(str(n % 900) if n % 100 else None, n) for n in range(1000)]
    table = LatestRecordTable(spark, str(tmp_path), ["id"], version="n")
    latest_rows = collect_rows(
        table.newest(make_df(spark, "id string, n int", versions + versions[-5:]))
    )
    assert Counter(latest_rows) == Counter(dict(versions).items())


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_aggregate_by_key_bounds_partition_size_and_preaggregates_hot_key(
    spark, monkeypatch, hot_key
):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 1000)
    key = when(col("id") % 2 == 0, lit(hot_key).cast("string")).otherwise(
        col("id").cast("string")
    )
    counts_df = keys.aggregate_by_key(
        spark.range(40_000).select(key.alias("key")), ["key"], count("*")
    )
    actual = []
    assert (
        count_shuffle_records(spark, lambda: actual.extend(collect_rows(counts_df)))
        < 21_000
    )
    assert Counter(actual) == Counter(
        [(hot_key, 20_000), *((str(n), 1) for n in range(1, 40_000, 2))]
    )
    assert largest_task_share(counts_df) * len(actual) < 1300
