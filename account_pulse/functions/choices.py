"""Predicates and CASE WHEN expression builders for short lists of rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first case whose condition is true, or ``default`` if none is."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def label_by_threshold(
    value: Column, thresholds: Iterable[tuple[Any, Any]], default: Any
) -> Column:
    """Label ``value`` by the first of the descending ``thresholds`` it meets, else ``default``; null stays null."""
    return first_match(
        [
            *((value >= threshold, label) for threshold, label in thresholds),
            (value.isNotNull(), default),
        ]
    )


def map_values(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``key`` in ``mapping`` by exact match, falling back to ``default``."""
    return first_match(
        ((key == mapping_key, value) for mapping_key, value in mapping.items()), default
    )
