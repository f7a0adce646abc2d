"""The ``@report`` decorator, which standardizes report output types."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

Arguments = ParamSpec("Arguments")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def report(build: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Mark a function as a report. Calculations use exact decimals, which are cast to double on output."""

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        return cast_decimals_to_double(build(*args, **kwargs))

    wrapper.is_report = True
    return wrapper
