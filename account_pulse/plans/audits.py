"""End-to-end audits of a scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from account_pulse.config import DEFAULT_CONFIG, ScoringConfig
from account_pulse.operators import cohorts, contracts, profiles, usage
from account_pulse.operators.joins import filter_known_accounts
from account_pulse.plans.scoring import ScoringPlan, prune_totals_columns
from account_pulse.sources.tables import Sources
from account_pulse.sources.workspace import checkpoint_eagerly


class RowCountScoringPlan(ScoringPlan):
    """A scoring plan that aggregates the full usage log once, so it can also reconcile row counts."""

    def __init__(
        self, sources: Sources, config: ScoringConfig = DEFAULT_CONFIG
    ) -> None:
        all_totals = usage.aggregate_usage_by_month(
            sources.daily_usage_logs, config.period
        )
        self._all_totals = checkpoint_eagerly(prune_totals_columns(all_totals, config))
        super().__init__(
            sources,
            config,
            usage_totals=usage.filter_totals_to_period(self._all_totals, config.period),
        )

    def row_counts(self, **precomputed: DataFrame) -> DataFrame:
        """Count rows per source and stage, plus ``excluded_usage``: the usage rows excluded from scoring.

        Stages passed in ``precomputed`` are counted from those DataFrames.
        """
        tables = {**self.sources.by_name(), **self.stages(), **precomputed}
        del tables["daily_usage_logs"]
        scored_totals = filter_known_accounts(self.usage_totals, self.sources.accounts)
        return profiles.row_counts(tables).unionByName(
            profiles.count_usage_rows(self._all_totals, scored_totals)
        )


def audit_cohort_scores(
    sources: Sources, config: ScoringConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize scores for the shelfware, spike-and-drop, overage and expansion cohorts in one usage log scan."""
    period = config.period
    lifetime_totals = checkpoint_eagerly(
        prune_totals_columns(
            usage.compute_lifetime_totals(sources.daily_usage_logs, period), config
        )
    )
    plan = ScoringPlan(
        sources,
        config,
        usage_totals=usage.filter_totals_to_period(lifetime_totals, period),
    )
    usage_profile = cohorts.build_usage_profile(lifetime_totals, period)
    return cohorts.summarize_cohort_scores(
        plan.account_scores,
        {
            "shelfware": cohorts.find_shelfware(usage_profile, sources.accounts),
            "spike_drop": cohorts.find_spike_and_drop(usage_profile),
            "overage": cohorts.find_consistent_overage(
                usage_profile, contracts.largest_commitment(sources.contracts), period
            ),
            "expansion": contracts.summarize_expansions(
                sources.contracts, period
            ).where("expanded"),
        },
    )
