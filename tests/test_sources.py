"""Round-trip tests for file and table I/O. All company names and CSV lines are synthetic."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from account_pulse import read_sources
from account_pulse.plans import loads
from account_pulse.sources import batch_tables, workspace
from account_pulse.sources.csv_files import COMPACT_LAYOUT, read_csv_source, write_csv
from account_pulse.sources.tables import read_catalog_sources, write_table
from tests.helpers import make_df, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "\\",
    '\\"',
    "end\\",
    "\n",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "\t",
    "#first",
    "NULL",
    "NaN",
    "\\N",
    "商会 𝄞",
    chr(0xFEFF) + "marked",
    "a\x00b",
    "x" * 20_000,
    "account_id",
]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    accounts_df = make_df(spark, "accounts", [(text,) * 4 for text in EDGE_CASE_TEXTS])
    for num_partitions in (1, len(EDGE_CASE_TEXTS)):
        assert collect_rows(
            write_csv(
                accounts_df.repartition(num_partitions), str(tmp_path), "accounts"
            )
        ) == collect_rows(accounts_df)


def test_csv_source_preserves_strings_in_splittable_and_unsplittable_files(
    spark, tmp_path
):
    accounts_df = make_df(spark, "accounts", [(text,) * 4 for text in EDGE_CASE_TEXTS])
    write_csv(accounts_df, str(tmp_path / "with a space"), "accounts", rows_per_file=1)
    assert collect_rows(
        read_csv_source(spark, str(tmp_path / "with a space"), "accounts")
    ) == collect_rows(accounts_df)


def test_large_csv_is_split_unless_it_has_multiline_values(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "16k"})
    header = (
        "log_id,account_id,usage_date,compute_credits_consumed,product_id,received_at\n"
    )
    lines = "".join(f'L{n},"A, ""{n}""",2025-01-01,1.5,P,\n' for n in range(2000))
    for last_id, splittable in (("plain", True), ("two\nlines", False)):
        (tmp_path / "daily_usage_logs.csv").write_text(
            f'{header}{lines}"{last_id}",B,,,,\n'
        )
        usage_df = read_csv_source(spark, str(tmp_path), "daily_usage_logs")
        assert (usage_df.rdd.getNumPartitions() > 1) == splittable
        assert collect_rows(
            usage_df.agg(count_distinct("account_id"), F.max("log_id"))
        ) == [(2001, last_id)]


def test_csv_round_trip_preserves_extreme_numbers_dates_and_microseconds(
    spark, settings, tmp_path
):
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    rows = [
        (
            "L1",
            "A",
            "0001-01-01",
            "-9999999999999999.99",
            "P",
            "2025-03-30T02:30:00.000001",
        ),
        ("L2", "A", "9999-12-31", "0.00", None, "2025-12-31T23:59:59.999999"),
    ]
    usage_df = make_df(spark, "daily_usage_logs", rows)
    assert collect_rows(
        write_csv(usage_df, str(tmp_path), "daily_usage_logs")
    ) == collect_rows(usage_df)


def test_load_csv_sources_is_idempotent(spark, awkward_dir, tmp_path):
    original = read_sources(spark, awkward_dir).by_name()
    for table, df in original.items():
        write_csv(df, str(tmp_path / "delivery"), table)
    for _ in range(2):
        loaded = loads.load_csv_sources(
            spark, str(tmp_path / "delivery"), str(tmp_path / "data")
        ).by_name()
    assert {table: collect_rows(df) for table, df in loaded.items()} == {
        table: collect_rows(df) for table, df in original.items()
    }


def test_compact_layout_is_read_with_declared_schema(spark, tmp_path):
    (tmp_path / "Daily_Usage_Logs.csv").write_bytes(
        b'log_id,account_id,date,compute_credits_consumed\r\nL1,A,2025-01-02,1.5\r\nL2,"","",""\r\n'
    )
    (tmp_path / "CSM_rep.csv").write_bytes(
        b'csm_id,name,region,segment\r\nR,"Lee, Sam",West,Enterprise\r\n'
    )
    assert collect_rows(
        read_csv_source(spark, str(tmp_path), "daily_usage_logs", COMPACT_LAYOUT)
    ) == [
        ("L1", "A", "2025-01-02", 1.5, None, None),
        ("L2", None, None, None, None, None),
    ]
    assert collect_rows(
        read_csv_source(spark, str(tmp_path), "csm_reps", COMPACT_LAYOUT),
        "csm_name",
        "segment",
    ) == [("Lee, Sam", "Enterprise")]


@pytest.mark.parametrize(
    "text",
    [
        "account_id,health_color,snapshot_date,compute_credits_consumed\nA,Red,2025-01-01,1\n",
        "health_color,account_id,snapshot_date,compute_credits_consumed\nRed,A,soon,1\n",
    ],
)
def test_csv_read_fails_on_swapped_columns_or_malformed_value(spark, tmp_path, text):
    (tmp_path / "health_snapshots.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_source(spark, str(tmp_path), "health_snapshots").collect()


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    cases = {
        'L1,"A, ""B""",2024-02-29,-1.5\r': "ok",
        ',"",,': "ok",
        "L1,A,2025-01-01": "bad_shape",
        'L1,"A,2025-01-01,1': "bad_shape",
        '"' + 'x""' * 50_000: "bad_shape",
        "L1,A,2025-02-29,oops": "bad_date",
        "L1,A,2025-01-01,1.005": "bad_number",
    }
    raw_lines = [
        *cases,
        None,
        "",
        "\r",
        "log_id,account_id,date,compute_credits_consumed",
    ]
    lines_df = make_df(
        spark,
        "usage_csv_lines",
        [(line_number, "f.csv", text) for line_number, text in enumerate(raw_lines)],
    )
    ingested = loads.ingest_usage_lines(lines_df, str(tmp_path))
    assert collect_rows(ingested.records) == [
        (0, "f.csv", "L1", 'A, "B"', "2024-02-29", -1.5),
        (1, "f.csv", None, None, None, None),
    ]
    assert dict(collect_rows(ingested.rejects, "line_text", "outcome")) == {
        text: outcome for text, outcome in cases.items() if outcome != "ok"
    }


def test_source_tables_are_loaded_lazily(spark, tmp_path):
    make_df(spark, "contracts", [("C",)]).write.parquet(
        str(tmp_path / "contracts.parquet")
    )
    sources = read_sources(spark, str(tmp_path)).replace(
        accounts=make_df(spark, "accounts")
    )
    assert (sources.contracts.count(), sources.accounts.count()) == (1, 0)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        sources.by_name()
    with pytest.raises(TypeError, match="not among the source tables"):
        sources.replace(usage=sources.contracts)


def test_reads_sources_from_catalog(spark, small_dir):
    sources = read_sources(spark, small_dir)
    for table, df in sources.by_name().items():
        df.select(*reversed(df.columns)).createOrReplaceGlobalTempView(table)
    assert collect_rows(
        read_catalog_sources(spark, "global_temp").contracts
    ) == collect_rows(sources.contracts)


@pytest.mark.parametrize("rows", [[], [("2025-01-01", 1)]])
def test_partitioned_table_preserves_column_order(spark, tmp_path, rows):
    stored_df = write_table(
        make_df(spark, "month date, n int", rows),
        str(tmp_path),
        "table",
        partition_by=["month"],
    )
    assert (stored_df.columns, collect_rows(stored_df)) == (["month", "n"], rows)


def test_keyed_table_handles_replays_uncommitted_batches_and_snapshots(spark, tmp_path):
    latest_table = batch_tables.LatestRecordTable(
        spark, str(tmp_path / "latest"), ["key"]
    )
    totals_table = batch_tables.TotalsTable(spark, str(tmp_path / "totals"), ["key"])
    for batch_id in (0, 1, 1, 2, 2, 3):
        for table in (latest_table, totals_table):
            table.upsert(
                make_df(
                    spark,
                    "key string, n long",
                    [("shared", batch_id), (f"own{batch_id}", 1)],
                ),
                batch_id,
            )
    make_df(spark, "key string, n long", [("shared", 99)]).write.parquet(
        f"{latest_table.path}/batch=4"
    )

    per_batch_entries = {f"own{batch_id}": 1 for batch_id in range(4)}
    assert latest_table.live_batches() == [2, 3]
    assert dict(collect_rows(latest_table.read())) == {**per_batch_entries, "shared": 3}
    assert dict(collect_rows(totals_table.read())) == {**per_batch_entries, "shared": 6}
    assert dict(collect_rows(latest_table.read(before=2))) == {
        "own0": 1,
        "own1": 1,
        "shared": 1,
    }


def test_small_change_batches_are_compacted_without_rewriting_large_snapshot(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(batch_tables, "MAX_CHANGE_BATCHES", 2)
    table = batch_tables.TotalsTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(100_000).withColumn("n", lit(1)), 0)
    for batch_id in range(1, 5):
        table.upsert(make_df(spark, "id long, n int", [(7, 10)]), batch_id)
    assert table.live_batches() == [0, 3, 4]
    assert collect_rows(table.read().groupBy("n").count()) == [(1, 99_999), (41, 1)]


def test_read_raises_when_table_has_no_committed_batches(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete batch"):
        batch_tables.AppendTable(spark, str(tmp_path)).read()


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        workspace.get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session("yarn", None))


def test_deleting_superseded_batches_preserves_table_contents(spark, tmp_path):
    table = batch_tables.TotalsTable(spark, str(tmp_path), ["name"])

    def upsert_batch(batch_id):
        table.upsert(
            make_df(spark, "name string, amount long", [("A", 1), (str(batch_id), 1)]),
            batch_id,
        )

    for batch_id in range(6):
        upsert_batch(batch_id)
    expected = collect_rows(table.read())
    superseded = table.superseded_folders()
    assert superseded and not table.superseded_folders(keep_from=0)
    for folder in superseded:
        shutil.rmtree(folder)
    upsert_batch(5)
    assert collect_rows(table.read()) == expected and ("A", 6) in expected
