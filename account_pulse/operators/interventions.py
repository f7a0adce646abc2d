"""Rep-facing outputs derived from health scores: attention queues, status transitions and outreach briefs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_format,
    format_string,
    greatest,
    lag,
    lit,
    lower,
    when,
)

from account_pulse.config import (
    AT_RISK,
    CHURNING,
    CRITICAL,
    HEALTHY,
    MONITOR,
    ScoringConfig,
    Weights,
)
from account_pulse.functions.choices import first_match, map_values
from account_pulse.functions.scores import status_worsened
from account_pulse.operators.joins import ACCOUNT_MONTH, deduplicate_accounts
from account_pulse.operators.ranking import with_row_number
from account_pulse.operators.scoring import HEALTH
from account_pulse.operators.views import display_name

# Renewal risk and recommended action for each status below healthy.
RENEWAL_RISKS = {
    MONITOR: "Moderate",
    AT_RISK: "High",
    CRITICAL: "Very High",
    CHURNING: "Imminent",
}
RECOMMENDED_ACTIONS = {
    MONITOR: "30-day check-in",
    AT_RISK: "60-day recovery plan",
    CRITICAL: "Executive engagement",
    CHURNING: "Immediate escalation",
}
ESCALATION_CONTACTS = {
    AT_RISK: "the customer success team lead",
    CRITICAL: "the executive sponsor",
    CHURNING: "the head of customer success",
}

# Diagnosis and customer call agenda for each lagging dimension.
_DIAGNOSES = {
    "consumption": "the credits used do not match the commitment",
    "deployment": "the product is not in daily use",
    "stability": "platform health has not been consistently green",
    "expansion": "the contract has not grown",
    "trend": "usage is not growing as it should",
}
_AGENDAS = {
    "consumption": "compare credits used with the commitment and plan next quarter's workloads",
    "deployment": "find out what keeps the product from daily use and agree on a rollout date",
    "stability": "go through the recent incidents and name an owner for each open problem",
    "expansion": "ask about new teams and projects that the contract does not cover yet",
    "trend": "ask which workloads have slowed down or moved elsewhere, and why",
}

# Diagnosis and agenda for dimensions that fall back to a default score because data is missing.
_MISSING_DATA_DIAGNOSES = {
    "consumption": "no commitment is on record to compare its use with",
    "stability": "there is no platform health data for the month, which is scored as neutral",
    "trend": "there is no usage data to fit a trend to, which is scored as neutral",
}
_MISSING_DATA_AGENDAS = {
    "consumption": "confirm the committed credits and have them recorded",
    "stability": "ask how the platform has been running, and have the missing health snapshots restored",
    "trend": "ask whether the product is in use, and have the metering checked if it is",
}


def _with_lagging_dimension(scores: DataFrame, weights: Weights) -> DataFrame:
    """Add the dimension with the largest weighted loss and its ``points_lost``. Ties go to the first dimension."""
    losses = {
        dimension: (100 - col(f"{dimension}_score")) * lit(weight)
        for dimension, weight in weights.items()
    }
    lagging_dimension = first_match(
        (loss == col("points_lost"), dimension) for dimension, loss in losses.items()
    )
    return scores.withColumn("points_lost", greatest(*losses.values())).withColumn(
        "lagging_dimension", lagging_dimension
    )


def with_previous_month(scores: DataFrame) -> DataFrame:
    """Add the previous scored month with its status and score. Expects at most one row per account and month."""
    account_window = Window.partitionBy("account_id").orderBy("month_start")
    lag_columns = {
        "previous_month": "month_start",
        "previous_status": "health_status",
        "previous_score": "health_score",
    }
    return scores.withColumns(
        {name: lag(column).over(account_window) for name, column in lag_columns.items()}
    )


def build_attention_queue(scores: DataFrame, weights: Weights) -> DataFrame:
    """Rank unhealthy accounts per rep and month by ascending score, and add a recommended action."""
    status = col("health_status")
    unhealthy = _with_lagging_dimension(
        scores.where(status != HEALTHY), weights
    ).select(*ACCOUNT_MONTH, "rep_id", *HEALTH, "lagging_dimension", "points_lost")
    return with_row_number(
        unhealthy,
        "queue_position",
        ["health_score", "account_id"],
        within=["rep_id", "month_start"],
    ).select(
        *ACCOUNT_MONTH,
        "rep_id",
        "queue_position",
        *HEALTH,
        map_values(status, RENEWAL_RISKS).alias("renewal_risk"),
        map_values(status, RECOMMENDED_ACTIONS).alias("recommended_action"),
        "lagging_dimension",
        "points_lost",
    )


def find_status_transitions(scores: DataFrame) -> DataFrame:
    """Return the months in which an account's status changed from its previous scored month."""
    previous_status = col("previous_status")
    current_status = col("health_status")
    return (
        with_previous_month(scores)
        .where(previous_status != current_status)
        .select(
            *ACCOUNT_MONTH,
            "rep_id",
            "previous_month",
            previous_status,
            current_status,
            "previous_score",
            "health_score",
            when(status_worsened(previous_status, current_status), "down")
            .otherwise("up")
            .alias("direction"),
            ((previous_status == HEALTHY) & (current_status == MONITOR)).alias(
                "healthy_to_monitor"
            ),
        )
    )


def build_health_narratives(
    scores: DataFrame, accounts: DataFrame, config: ScoringConfig
) -> DataFrame:
    """Build a plain-language ``narrative`` and ``outreach_brief`` for each account-month scored below healthy.

    The text is templated from row values, so it is deterministic and consistent with the score.
    A dimension that lags only because of missing data is described as such.
    """
    unhealthy = with_previous_month(scores).where(
        col("health_score") < config.bands.healthy
    )
    enriched = unhealthy.join(
        deduplicate_accounts(accounts, "company_name"), "account_id"
    )
    return _with_lagging_dimension(enriched, config.weights).select(
        *ACCOUNT_MONTH,
        "rep_id",
        *HEALTH,
        "lagging_dimension",
        _narrative().alias("narrative"),
        _outreach_brief().alias("outreach_brief"),
    )


def _lagging_dimension_text(
    messages: dict[str, str], missing_data_messages: dict[str, str]
) -> Column:
    dimension = col("lagging_dimension")
    has_data_by_dimension = {
        "consumption": col("consumption_ratio").isNotNull(),
        "stability": col("has_snapshots"),
        "trend": col("has_usage"),
    }
    has_data = map_values(dimension, has_data_by_dimension, True)
    return when(has_data, map_values(dimension, messages)).otherwise(
        map_values(dimension, missing_data_messages)
    )


def _narrative() -> Column:
    def format_month(column: str) -> Column:
        return date_format(column, "MMMM yyyy")

    status = col("health_status")
    lagging_dimension = col("lagging_dimension")
    score_change = col("health_score") - col("previous_score")
    previous_month = format_month("previous_month")
    change_text = first_match(
        [
            (
                score_change < 0,
                format_string(
                    "That is %s points lower than in %s.", -score_change, previous_month
                ),
            ),
            (
                score_change > 0,
                format_string(
                    "That is %s points higher than in %s.", score_change, previous_month
                ),
            ),
            (
                score_change == 0,
                format_string("That is the same as in %s.", previous_month),
            ),
        ]
    )
    return concat_ws(
        " ",
        format_string(
            "%s scored %s in %s: status %s, %s renewal risk.",
            display_name("company_name", "account_id"),
            "health_score",
            format_month("month_start"),
            status,
            lower(map_values(status, RENEWAL_RISKS)),
        ),
        change_text,
        format_string(
            "It loses most on %s, %s points, because %s.",
            lagging_dimension,
            F.round("points_lost", 2),
            _lagging_dimension_text(_DIAGNOSES, _MISSING_DATA_DIAGNOSES),
        ),
        when(
            col("consumption_ratio").isNotNull(),
            format_string(
                "It used %.0f%% of its committed credits.",
                col("consumption_ratio") * 100,
            ),
        ).otherwise("It has no committed credits."),
        when(
            col("anomaly_flag"),
            "Its usage pattern is flagged as anomalous, which halves the trend score.",
        ),
    )


def _outreach_brief() -> Column:
    status = col("health_status")
    return concat_ws(
        " ",
        format_string("Next step: %s.", map_values(status, RECOMMENDED_ACTIONS)),
        concat(lit("Involve "), map_values(status, ESCALATION_CONTACTS), lit(".")),
        format_string(
            "On the call, %s.", _lagging_dimension_text(_AGENDAS, _MISSING_DATA_AGENDAS)
        ),
        when(
            col("overage_flag"),
            "Use is well over the commitment, so propose a larger contract.",
        ),
        when(
            col("anomaly_flag"),
            "Ask what lay behind the unusual usage and agree on a re-engagement plan.",
        ),
    )
