"""Parse raw CSV lines into typed usage records, with a rejection reason for each invalid line.

``from_csv`` repairs stray quotes, pads short lines and rounds long numbers. Billing data must not be
silently coerced, so a line must match the expected format exactly to produce typed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    when,
)

from account_pulse.functions.choices import first_match
from account_pulse.operators.quality import USAGE_COLUMNS
from account_pulse.sources.schemas import SCHEMAS

OK = "ok"

_HEADER_PREFIX = "log_id,"

# A field is either fully quoted or has no quotes. Possessive quantifiers avoid backtracking on long malformed lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(USAGE_COLUMNS)) + r"\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"


def _split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""

    def extract_field(index: int) -> Column:
        unquoted = regexp_replace(
            regexp_extract(line, _LINE_PATTERN, index + 1), r'\A"|"\z', ""
        )
        return replace(unquoted, lit('""'), lit('"'))

    extracted_fields = array(*map(extract_field, range(len(USAGE_COLUMNS))))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), extracted_fields
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty, non-header line, adding an ``outcome`` and, if it is ``ok``, the four typed values.

    The other outcomes are ``bad_shape``, ``bad_date`` and ``bad_number``. An empty field is a valid null.
    """
    line, fields = col("line"), col("fields")
    raw_cols = {
        name: nullif(get(fields, index), lit(""))
        for index, name in enumerate(USAGE_COLUMNS)
    }
    typed_cols = {
        name: value.try_cast(SCHEMAS["daily_usage_logs"][name].dataType)
        for name, value in raw_cols.items()
    }
    raw_date = raw_cols["usage_date"]
    raw_credits = raw_cols["compute_credits_consumed"]
    rejection_rules = [
        (fields.isNull() | (array_size(fields) != len(USAGE_COLUMNS)), "bad_shape"),
        (
            raw_date.isNotNull()
            & (~raw_date.rlike(_DATE_PATTERN) | typed_cols["usage_date"].isNull()),
            "bad_date",
        ),
        (~raw_credits.rlike(_NUMBER_PATTERN), "bad_number"),
    ]
    is_ok = col("outcome") == OK
    return (
        lines.withColumn("line", regexp_replace("line_text", r"\r\z", ""))
        .where(
            ~col("line_text").isin("", "\r")
            & ~col("line_text").startswith(_HEADER_PREFIX)
        )
        .withColumn("fields", _split_fields(line))
        .withColumn("outcome", first_match(rejection_rules, OK))
        .select(
            *lines.columns,
            "outcome",
            *(when(is_ok, value).alias(name) for name, value in typed_cols.items()),
        )
    )
