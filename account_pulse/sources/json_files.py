"""JSON writers for dashboard datasets and single-document run reports."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from account_pulse.sources import files
from account_pulse.sources.tables import get_overwrite_writer


def write_json_lines(
    df: DataFrame, folder: str, name: str, partition_by: str
) -> DataFrame:
    """Overwrite the JSON Lines dataset ``name`` in ``folder``, preserving null fields, and read it back."""
    path = f"{folder}/{name}"
    get_overwrite_writer(df).partitionBy(partition_by).json(
        path, ignoreNullFields=False
    )
    return df.sparkSession.read.json(path, df.schema, mode="FAILFAST")


def write_json_document(
    spark: SparkSession, path: str, document: Mapping[str, Any]
) -> None:
    """Write a small report as a single indented JSON file, serializing decimals as floats."""
    files.write_text(spark, path, json.dumps(document, indent=2, default=float) + "\n")
