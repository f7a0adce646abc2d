"""The command line: one command per job. The exit status is 1 when a quality check fails."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from account_pulse.config import (
    ANOMALY_METHODS,
    DEFAULT_CONFIG,
    DEFAULT_RULES,
    DIMENSIONS,
    REPORTING_YEAR,
    TREND_METHODS,
    Period,
    QualityRules,
    ScoringConfig,
    Weights,
)
from account_pulse.operators import integrity, quality
from account_pulse.plans import (
    dashboard_export,
    file_run,
    loads,
    quality_runs,
    warehouse_run,
)
from account_pulse.plans.publishing import (
    QualityGateError,
    ScoreStore,
    run_gated_scoring,
)
from account_pulse.queries import catalog
from account_pulse.session import build_session
from account_pulse.sources.csv_files import COMPACT_LAYOUT, STANDARD_LAYOUT, write_csv
from account_pulse.sources.tables import read_sources, write_table
from account_pulse.streaming.alerts import OverageAlertStream, InactiveAccountStream
from account_pulse.streaming.consumption import (
    DailyUsageStream,
    MonthlyConsumptionStream,
)
from account_pulse.streaming.intake import UsageUpsertStream, UsageValidationStream
from account_pulse.streaming.job import read_usage_stream

log = logging.getLogger(__name__)

EXIT_CHECK_FAILED = 1

_LAYOUTS = {"standard": STANDARD_LAYOUT, "compact": COMPACT_LAYOUT}
_WRITERS = {"parquet": write_table, "csv": write_csv}
_STREAMS = {
    "monthly-consumption": MonthlyConsumptionStream,
    "daily-usage": DailyUsageStream,
    "validation": UsageValidationStream,
    "upsert": UsageUpsertStream,
    "overage-alerts": OverageAlertStream,
    "silent-accounts": InactiveAccountStream,
}
_FILTER_COLUMNS = ("region", "segment", "status", "industry")
_DATE_OPTIONS = ("as_of", "closing_day", "cut_off", "launch", "shadow_start")
_MAX_DISPLAY_ROWS = 40


def _score(spark: SparkSession, args: Namespace) -> None:
    """Store all six scoring stages as Parquet tables, resuming a stopped run."""
    stage_tables = warehouse_run.run_warehouse_scoring(
        spark, args.data_dir, args.output_folder, _build_scoring_config(args)
    )
    _show(warehouse_run.control_totals(stage_tables))


def _score_files(spark: SparkSession, args: Namespace) -> None:
    """Score five CSV sources into two CSV outputs and a report."""
    run = file_run.run_file_scoring(
        spark,
        args.input_folder,
        args.output_folder,
        _build_scoring_config(args),
        _LAYOUTS[args.layout],
    )
    print(json.dumps(run.report, indent=2, default=float))


def _publish(spark: SparkSession, args: Namespace) -> int | None:
    """Check the sources, and publish their scores to a store unless a check fails."""
    sources = read_sources(spark, args.data_dir)
    if args.drop_quarantined:
        sources = quality.drop_quarantined_rows(sources, args.period)
    try:
        run = run_gated_scoring(
            sources,
            args.store,
            args.run_at,
            _build_scoring_config(args),
            _build_quality_rules(args),
        )
    except QualityGateError as error:
        log.error("%s", error)
        run = error.run
    return _report_check_results(spark, run)


def _merge_late_usage(spark: SparkSession, args: Namespace) -> None:
    """Merge the Parquet files of late usage that are new at a path into published scores."""
    release = ScoreStore(spark, args.store).merge_late_files(
        args.delivery, _build_scoring_config(args)
    )
    print(
        f"{args.delivery} is part of release {release.number}"
        if release
        else f"{args.delivery} has no new files"
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's views of the published scores as JSON records."""
    store = ScoreStore(spark, args.store)
    sources = read_sources(spark, args.data_dir)
    release = store.latest_release().number
    exported = dashboard_export.export_dashboard(
        store.account_scores(release),
        store.rep_scores(release),
        sources,
        args.output_folder,
        args.period,
    )
    _show(
        dashboard_export.export_manifest(exported).orderBy("view_name", "month_start")
    )


def _check_files(spark: SparkSession, args: Namespace) -> int | None:
    """Run the six quality checks on a CSV delivery, writing a quarantine log and a report."""
    run = quality_runs.run_csv_quality_suite(
        spark,
        args.input_folder,
        args.output_folder,
        args.run_at,
        args.period,
        _build_quality_rules(args),
        _LAYOUTS[args.layout],
    )
    return _report_check_results(spark, run)


def _check_tables(spark: SparkSession, args: Namespace) -> int | None:
    """Run the six warehouse assertions on the stored sources, writing their failing rows."""
    sources = read_sources(spark, args.data_dir)
    results = quality_runs.run_assertions(
        sources, args.output_folder, args.period, _build_quality_rules(args)
    )
    _show(results)
    return None if results.where("not passed").isEmpty() else EXIT_CHECK_FAILED


def _load_files(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV delivery of the five sources into a data folder, and profile what was stored."""
    sources = loads.load_csv_sources(
        spark, args.input_folder, args.data_dir, _LAYOUTS[args.layout]
    )
    _show(integrity.profile_columns(sources.by_name()))


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Process the usage files that land in a folder, resuming where the last run stopped."""
    job = _STREAMS[args.job](
        spark, args.output_folder, read_sources(spark, args.data_dir), args.period
    )
    job.start(
        read_usage_stream(spark, args.landing_folder, args.files_per_batch),
        args.interval,
    ).awaitTermination()


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run one report on a data folder, and show its first rows or write all of them."""
    report_fn = catalog.get_reports()[args.name]
    available_kwargs = {
        "config": _build_scoring_config(args),
        "period": args.period,
        "rules": _build_quality_rules(args),
        "seed": args.seed,
        "month": args.month,
        "scores_folder": args.scores_folder,
        "output_folder": args.output_folder,
        **{name: getattr(args, name) for name in _FILTER_COLUMNS},
        **{name: day for name in _DATE_OPTIONS if (day := getattr(args, name))},
    }
    accepted_params = inspect.signature(report_fn).parameters
    report_df = report_fn(
        spark,
        args.data_dir,
        **{
            name: value
            for name, value in available_kwargs.items()
            if name in accepted_params
        },
    )
    if args.output_folder:
        report_df = _WRITERS[args.format](report_df, args.output_folder, args.name)
    _show(report_df)


def _report_check_results(
    spark: SparkSession, run: quality_runs.QualityRunResult
) -> int | None:
    _show(run.verdicts.as_table(spark))
    return EXIT_CHECK_FAILED if run.verdicts.failed_checks else None


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_scoring_config(args: Namespace) -> ScoringConfig:
    return ScoringConfig(
        args.period,
        args.weights,
        trend=args.trend,
        anomaly=args.anomaly,
        seed=args.seed,
    )


def _build_quality_rules(args: Namespace) -> QualityRules:
    return QualityRules(args.expected_orphan_prefix, args.future_row_tolerance)


def month(text: str) -> date:
    """Parse a month argument such as ``2025-06``."""
    return date.fromisoformat(f"{text}-01")


def period(text: str) -> Period:
    """Parse a period argument such as ``2025`` or ``2025-04:2026-03``."""
    if text.isdigit():
        return Period.year(int(text))
    start_month, end_month = text.split(":")
    return Period(month(start_month), Period.month_of(month(end_month)).end)


def weights(text: str) -> Weights:
    """Parse a weights argument such as ``0.2,0.2,0.15,0.15,0.3``."""
    return Weights(**dict(zip(DIMENSIONS, map(float, text.split(",")), strict=True)))


def _add_scoring_options(
    parser: ArgumentParser, defaults: ScoringConfig = DEFAULT_CONFIG
) -> None:
    parser.add_argument(
        "--weights", type=weights, default=defaults.weights, help=",".join(DIMENSIONS)
    )
    parser.add_argument(
        "--trend",
        choices=TREND_METHODS,
        default=defaults.trend,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--anomaly",
        choices=ANOMALY_METHODS,
        default=defaults.anomaly,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--seed", type=int, default=defaults.seed, help="of the forest and of samples"
    )


def _add_quality_options(parser: ArgumentParser, timestamped: bool = False) -> None:
    parser.add_argument(
        "--expected-orphan-prefix", default=DEFAULT_RULES.expected_orphan_prefix
    )
    parser.add_argument(
        "--future-row-tolerance", type=int, default=DEFAULT_RULES.future_row_tolerance
    )
    if timestamped:
        parser.add_argument(
            "--run-at",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="default: now",
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="account_pulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], int | None],
        *path_args: str,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if "input_folder" in path_args:
            subparser.add_argument(
                "--layout",
                choices=_LAYOUTS,
                default="standard",
                help="of the CSV files",
            )
        if handler is not _load_files:
            subparser.add_argument(
                "--period",
                type=period,
                default=REPORTING_YEAR,
                help="2025, or 2025-04:2026-03",
            )
        return subparser

    _add_scoring_options(add_command("score", _score, "data_dir", "output_folder"))
    _add_scoring_options(
        add_command("score-files", _score_files, "input_folder", "output_folder"),
        file_run.FILE_RUN_CONFIG,
    )

    publish = add_command("publish", _publish, "data_dir", "store")
    publish.add_argument(
        "--drop-quarantined",
        action="store_true",
        help="remove failing rows before the checks",
    )
    _add_scoring_options(publish)
    _add_quality_options(publish, timestamped=True)

    _add_scoring_options(
        add_command("merge-late", _merge_late_usage, "delivery", "store")
    )
    add_command("export", _export, "data_dir", "store", "output_folder")
    _add_quality_options(
        add_command("check-files", _check_files, "input_folder", "output_folder"),
        timestamped=True,
    )
    _add_quality_options(
        add_command("check-tables", _check_tables, "data_dir", "output_folder")
    )
    add_command("load-files", _load_files, "input_folder", "data_dir")

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=_STREAMS)
    for path_arg in ("data_dir", "landing_folder", "output_folder"):
        stream.add_argument(path_arg)
    stream.add_argument(
        "--interval", help='keep running, with a batch every "5 minutes" or the like'
    )
    stream.add_argument("--files-per-batch", type=int)

    report = add_command("report", _run_report)
    report.epilog = "reports:\n" + "\n".join(
        f"  {name}: {report_fn.__doc__}"
        for name, report_fn in catalog.get_reports().items()
    )
    report.add_argument("name", choices=catalog.get_reports(), metavar="name")
    report.add_argument("data_dir")
    report.add_argument(
        "--output-folder", help="write the report, and whatever else it stores, here"
    )
    report.add_argument("--format", choices=_WRITERS, default="parquet")
    report.add_argument(
        "--month",
        type=month,
        help="of a dashboard view, such as 2025-06; default: the last",
    )
    report.add_argument(
        "--scores-folder",
        help="serve a dashboard view from the output of the score command",
    )
    for name in _FILTER_COLUMNS:
        report.add_argument(f"--{name}", help="filter of a dashboard view")
    for name in _DATE_OPTIONS:
        report.add_argument(
            f"--{name.replace('_', '-')}",
            type=date.fromisoformat,
            help="a day, for reports with one",
        )
    _add_scoring_options(report)
    _add_quality_options(report)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("account_pulse").setLevel(logging.INFO)
    return args.run(build_session(), args) or 0
