"""Score publishing: a versioned store with atomic releases, a quality gate and late-arriving usage merges."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from account_pulse.config import (
    DEFAULT_CONFIG,
    DEFAULT_RULES,
    QualityRules,
    ScoringConfig,
)
from account_pulse.functions.exact import sum_or_zero
from account_pulse.operators import rollups, usage
from account_pulse.operators.joins import (
    ACCOUNT_MONTH,
    get_distinct_account_ids,
    combine_single_row_aggregates,
)
from account_pulse.operators.scoring import ACCOUNT_SCORE_COLUMNS, HEALTH
from account_pulse.plans.quality_runs import QualityRunResult, run_quality_suite
from account_pulse.plans.scoring import ScoringPlan, prune_totals_columns, rescore
from account_pulse.sources import files
from account_pulse.sources.batch_tables import LatestRecordTable
from account_pulse.sources.schemas import SCHEMAS
from account_pulse.sources.tables import (
    Sources,
    list_files,
    read_listed_files,
    create_summary_df,
)
from account_pulse.sources.workspace import checkpoint_eagerly

log = logging.getLogger(__name__)

FULL_RUN = "full"
LATE_USAGE = "late"

# Also store the commitment, needed for rescoring, and the ARR, needed for rep rollups.
_BOOK_COLUMNS = (*ACCOUNT_SCORE_COLUMNS, "committed_monthly_credits", "current_arr")

_FILE_RECORD_SCHEMA = "path string, version bigint"


class Release(NamedTuple):
    """A committed version of the store. ``label`` is the fingerprint of a full run's config or a late batch."""

    number: int
    kind: str
    label: str


class ScoreStore:
    """A versioned, file-based store of published account and rep scores.

    Releases are atomic: each becomes visible only after all its tables are written. Readers never see
    account and rep scores from different runs, and an interrupted run leaves the published data
    unchanged. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._release_folder = f"{folder}/releases"
        self._usage_totals = LatestRecordTable(
            spark, f"{folder}/usage_totals", ACCOUNT_MONTH
        )
        self._book = LatestRecordTable(
            spark, f"{folder}/account_scores_monthly", ACCOUNT_MONTH
        )
        self._rep_scores = LatestRecordTable(
            spark, f"{folder}/rep_scores_monthly", rollups.REP_MONTH
        )
        self._merged_files = LatestRecordTable(
            spark, f"{folder}/merged_files", ["path"]
        )

    def releases(self) -> list[Release]:
        """Return the committed releases, oldest first."""
        name_parts = (
            name.split(".", 2)
            for name in files.list_names(self._spark, self._release_folder)
        )
        return sorted(
            Release(int(number), kind, label) for number, kind, label in name_parts
        )

    def latest_release(self) -> Release:
        releases = self.releases()
        if not releases:
            raise FileNotFoundError(f"nothing has been published to {self._folder}")
        return releases[-1]

    def account_scores(self, release: int | None = None) -> DataFrame:
        """Return the account scores as of ``release``, defaulting to the latest."""
        return self._book.read(before=self._end_of(release)).select(
            *ACCOUNT_SCORE_COLUMNS
        )

    def rep_scores(self, release: int | None = None) -> DataFrame:
        """Return the rep scores as of ``release``, defaulting to the latest."""
        return self._rep_scores.read(before=self._end_of(release))

    def control_totals(self) -> DataFrame:
        """Return one row with the latest release's account and rep row counts and the sum of its account scores."""
        if not self.releases():
            return create_summary_df(
                self._spark,
                [(0, 0, 0.0)],
                "account_rows bigint, rep_rows bigint, score_total double",
            )
        account_totals = self.account_scores().agg(
            count("*").alias("account_rows"),
            sum_or_zero("health_score").cast("double").alias("score_total"),
        )
        rep_totals = self.rep_scores().agg(count("*").alias("rep_rows"))
        return combine_single_row_aggregates(account_totals, rep_totals).select(
            "account_rows", "rep_rows", "score_total"
        )

    def publish(
        self, sources: Sources, config: ScoringConfig = DEFAULT_CONFIG
    ) -> Release:
        """Score the sources and publish the result as a full refresh.

        This also discards merged late usage and resets the merge history, so any batch can be merged
        again. Clear a landing folder once its rows have been loaded into the sources.
        """
        release_number = len(self.releases())
        totals = usage.compute_monthly_totals(sources.daily_usage_logs, config.period)
        self._usage_totals.replace(prune_totals_columns(totals, config), release_number)
        plan = ScoringPlan(sources, config, usage_totals=self._usage_totals.read())
        self._book.replace(plan.book.select(*_BOOK_COLUMNS), release_number)
        self._rep_scores.replace(
            rollups.rep_scores(self._book.read(), sources.csm_reps), release_number
        )
        self._merged_files.replace(
            create_summary_df(self._spark, [], _FILE_RECORD_SCHEMA), release_number
        )
        return self._commit(
            Release(release_number, FULL_RUN, files.fingerprint_values(config))
        )

    def merge_late_usage(
        self,
        batch_name: str,
        late_usage: DataFrame,
        config: ScoringConfig = DEFAULT_CONFIG,
    ) -> Release:
        """Merge a batch of late-arriving usage and return the release that contains it.

        A batch is skipped only if the same rows were merged under the same name since the last full run.
        A single late row can change an account's trend, so all months of the affected accounts are upserted,
        followed by their reps' scores. Uses the stored monthly totals instead of rescanning the usage log.
        """
        releases = self._since_full_run(config)
        count_and_checksum = late_usage.agg(
            count("*"), F.sum(xxhash64("*").cast("decimal(38,0)"))
        ).first()
        new_release = Release(
            releases[-1].number + 1,
            LATE_USAGE,
            files.fingerprint_values(batch_name, *count_and_checksum),
        )
        for release in releases:
            if (release.kind, release.label) == (new_release.kind, new_release.label):
                log.info(
                    "delivery %s is already part of release %d",
                    batch_name,
                    release.number,
                )
                return release
        return self._merge(
            new_release,
            late_usage,
            create_summary_df(self._spark, [], _FILE_RECORD_SCHEMA),
            config,
        )

    def merge_late_files(
        self, path: str, config: ScoringConfig = DEFAULT_CONFIG
    ) -> Release | None:
        """Merge new Parquet files at or below ``path`` and return the release, or None if there are no new files.

        Intended for incremental loads from a landing folder. Raises ``ValueError`` if a file has changed
        since it was merged, because its earlier rows cannot be rolled back.
        """
        release_number = self._since_full_run(config)[-1].number + 1
        merged_files = create_summary_df(self._spark, [], _FILE_RECORD_SCHEMA)
        if self._merged_files.live_batches(before=release_number):
            merged_files = self._merged_files.read(before=release_number)
        version = xxhash64("length", "modificationTime").alias("version")
        listed_files = list_files(self._spark, [path]).select("path", version)
        listed_files = checkpoint_eagerly(
            listed_files.join(
                merged_files.withColumnRenamed("version", "merged"), "path", "left"
            )
        )
        if modified_file := listed_files.where(col("version") != col("merged")).first():
            raise ValueError(
                f"{modified_file.path} has changed since it was merged; deliver new rows in a new file"
            )

        new_files = listed_files.where(col("merged").isNull()).drop("merged")
        # Collecting the paths is safe: the driver holds the full file list for any scan anyway.
        if not (paths := [row.path for row in new_files.collect()]):
            return None
        late_usage = read_listed_files(
            self._spark, path, paths, SCHEMAS["daily_usage_logs"]
        )
        return self._merge(
            Release(
                release_number, LATE_USAGE, files.fingerprint_values(*sorted(paths))
            ),
            late_usage,
            new_files,
            config,
        )

    def _merge(
        self,
        release: Release,
        late_usage: DataFrame,
        new_files: DataFrame,
        config: ScoringConfig,
    ) -> Release:
        late_totals = checkpoint_eagerly(
            prune_totals_columns(
                usage.compute_monthly_totals(late_usage, config.period), config
            )
        )

        def read_affected_accounts(table: LatestRecordTable) -> DataFrame:
            return table.read(before=release.number).join(
                get_distinct_account_ids(late_totals), "account_id", "left_semi"
            )

        totals = checkpoint_eagerly(
            usage.merge_totals(
                read_affected_accounts(self._usage_totals).unionByName(late_totals)
            )
        )
        rescored = checkpoint_eagerly(
            rescore(read_affected_accounts(self._book), totals, config).select(
                *_BOOK_COLUMNS
            )
        )
        self._usage_totals.upsert(totals, release.number)
        self._book.upsert(rescored, release.number)

        affected_reps = (
            self._rep_scores.read(before=release.number)
            .select("csm_id", *rollups.REP_ATTRIBUTES)
            .distinct()
            .join(
                rescored.select(col("rep_id").alias("csm_id")).distinct(),
                "csm_id",
                "left_semi",
            )
        )
        self._rep_scores.upsert(
            rollups.rep_scores(self._book.read(), affected_reps), release.number
        )
        self._merged_files.upsert(new_files, release.number)
        return self._commit(release)

    def _since_full_run(self, config: ScoringConfig) -> list[Release]:
        """Return the latest full run and all later releases. The full run must have used ``config``."""
        releases = self.releases()
        full_runs = [release for release in releases if release.kind == FULL_RUN]
        if not full_runs or full_runs[-1].label != files.fingerprint_values(config):
            raise ValueError(
                "late usage needs scores that were published with the same settings"
            )
        return releases[full_runs[-1].number :]

    def _end_of(self, release: int | None) -> int:
        """Return the exclusive upper bound on batch numbers for ``release``, defaulting to the latest."""
        latest = self.latest_release().number
        if release is not None and not 0 <= release <= latest:
            raise ValueError(f"there is no release {release}")
        return 1 + (latest if release is None else release)

    def _commit(self, release: Release) -> Release:
        files.write_text(
            self._spark,
            f"{self._release_folder}/{release.number}.{release.kind}.{release.label}",
        )
        return release


def refresh_scores(
    store: ScoreStore,
    batch_name: str,
    late_usage: DataFrame,
    config: ScoringConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Merge late-arriving usage into the store and return all account scores with their previous values.

    ``refreshed`` is true for every month of the accounts affected by the batch.
    """
    release_number = store.merge_late_usage(batch_name, late_usage, config).number
    previous_scores = store.account_scores(release_number - 1).select(
        *ACCOUNT_MONTH,
        col("health_score").alias("previous_score"),
        col("health_status").alias("previous_status"),
    )
    affected_accounts = get_distinct_account_ids(
        usage.filter_usage_to_period(late_usage, config.period)
    ).withColumn("refreshed", lit(True))
    return (
        store.account_scores(release_number)
        .select(*ACCOUNT_MONTH, *HEALTH)
        .join(previous_scores, ACCOUNT_MONTH, "left")
        .join(affected_accounts, "account_id", "left")
        .fillna(False, "refreshed")
    )


class QualityGateError(RuntimeError):
    """Raised when a failed quality check blocks scoring. ``run`` holds the check results and the quarantine log."""

    def __init__(self, run: QualityRunResult) -> None:
        super().__init__(f"scoring halted by {', '.join(run.verdicts.failed_checks)}")
        self.run = run


def run_gated_scoring(
    sources: Sources,
    folder: str,
    run_at: datetime,
    config: ScoringConfig = DEFAULT_CONFIG,
    rules: QualityRules = DEFAULT_RULES,
) -> QualityRunResult:
    """Validate the sources, then publish their scores to the :class:`ScoreStore` in ``folder``.

    The quarantine log and the report are always written to ``folder/quality``. A failed check raises
    :class:`QualityGateError` and leaves the published scores unchanged.
    """
    run = run_quality_suite(sources, f"{folder}/quality", run_at, config.period, rules)
    if run.verdicts.failed_checks:
        raise QualityGateError(run)
    ScoreStore(sources.accounts.sparkSession, folder).publish(sources, config)
    return run


def attempt_gated_scoring(
    sources: Sources,
    folder: str,
    run_at: datetime,
    config: ScoringConfig = DEFAULT_CONFIG,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Call :func:`run_gated_scoring` and return a run history row, without raising if the quality gate fails.

    The row holds the check result counts, a ``published`` flag and the store's control totals after the run.
    """
    spark = sources.accounts.sparkSession
    try:
        run = run_gated_scoring(sources, folder, run_at, config, rules)
    except QualityGateError as exc:
        log.warning("%s", exc)
        run = exc.run
    gate_summary = run.verdicts.gate(spark).withColumnRenamed(
        "safe_to_run", "published"
    )
    return combine_single_row_aggregates(
        gate_summary, ScoreStore(spark, folder).control_totals()
    )
