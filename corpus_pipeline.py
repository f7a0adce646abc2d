"""Remove toxic, low-quality and near-duplicate documents, then pack the rest into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the data folder containing ``labels``. Filter stages return the retained rows unchanged, with all columns.
Null and blank texts pass the toxicity filter and are dropped by the quality filter. Duplicate rows get
identical scores and are deduplicated in the third stage. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from account_pulse.llm.near_duplicates import drop_near_duplicates
from account_pulse.llm.queries import (
    PREDICTION_THRESHOLD,
    build_packing_plan,
    quality_verdict,
    read,
    toxicity_verdict,
)
from account_pulse.sources.workspace import make_unique_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold. Without labelled examples, keep all documents."""
    return docs.where(
        toxicity_verdict(docs, read(spark, sf_dir, "labels"))["score"]
        < PREDICTION_THRESHOLD
    )


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold. Without labelled examples, keep all that contain words."""
    return docs.where(
        quality_verdict(docs, read(spark, sf_dir, "labels"))["score"]
        >= PREDICTION_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a training sequence and offset."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packing plan.

    Each stage's output is written to ``<folder>/<stage name>`` and read back for the next stage. ``folder``
    defaults to a unique path in the cluster's shared folder. Existing tables are never overwritten.
    """
    folder = folder or make_unique_path(spark, "corpus-pipeline")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_df = stage(spark, docs, sf_dir)
        output_df.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(output_df.schema).parquet(f"{folder}/{name}")
    return docs
