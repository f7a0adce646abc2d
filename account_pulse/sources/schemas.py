"""Declared schemas of the input tables. All columns are nullable so that invalid rows reach the quality checks."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_DATE = DateType()
_AMOUNT = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "csm_reps": _build_schema(
        csm_id=_STRING, csm_name=_STRING, region=_STRING, segment=_STRING
    ),
    "accounts": _build_schema(
        account_id=_STRING, company_name=_STRING, industry=_STRING, rep_id=_STRING
    ),
    "contracts": _build_schema(
        contract_id=_STRING,
        account_id=_STRING,
        start_date=_DATE,
        end_date=_DATE,
        annual_commit_dollars=_AMOUNT,
        included_monthly_compute_credits=LongType(),
    ),
    "daily_usage_logs": _build_schema(
        log_id=_STRING,
        account_id=_STRING,
        usage_date=_DATE,
        compute_credits_consumed=_AMOUNT,
        product_id=_STRING,
        received_at=TimestampNTZType(),
    ),
    "health_snapshots": _build_schema(
        health_color=_STRING,
        account_id=_STRING,
        snapshot_date=_DATE,
        compute_credits_consumed=_AMOUNT,
    ),
    "usage_csv_lines": _build_schema(
        line_id=LongType(), file_name=_STRING, line_text=_STRING
    ),
    "product_purchases": _build_schema(
        account_id=_STRING, product_id=_STRING, purchased_on=_DATE
    ),
    "support_tickets": _build_schema(
        ticket_id=_STRING,
        account_id=_STRING,
        priority=IntegerType(),
        opened_on=_DATE,
        closed_on=_DATE,
        ticket_text=_STRING,
    ),
    "labelled_tickets": _build_schema(
        ticket_no=LongType(),
        opened_on=_DATE,
        ticket_text=_STRING,
        sentiment=_STRING,
        urgent=BooleanType(),
        recurring=BooleanType(),
        churn_threat=BooleanType(),
    ),
    "book_assignments": _build_schema(csm_id=_STRING, inherited_on=_DATE),
    "expert_reviews": _build_schema(
        account_id=_STRING, review_date=_DATE, expert_at_risk=BooleanType()
    ),
    "renewals": _build_schema(
        account_id=_STRING, renewal_date=_DATE, renewed=BooleanType()
    ),
    "csm_actions": _build_schema(
        csm_id=_STRING, account_id=_STRING, action_date=_DATE, action_type=_STRING
    ),
}
