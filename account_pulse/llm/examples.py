"""Labelled examples for the classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from account_pulse.llm.tasks import select_id_and_text
from account_pulse.sources.workspace import checkpoint_eagerly

# Limits the label broadcast to about 32 MB.
MAX_EXAMPLES = 500_000

_SAMPLING_BUCKETS = 2**40


@dataclass(frozen=True)
class HeldOutFold:
    """A held-out fold: documents where the CRC-32 of the id string, modulo ``folds``, equals ``remainder``."""

    folds: int
    remainder: int

    def holds(self, id_col: str = "doc_id") -> Column:
        return crc32(col(id_col).cast("string")) % self.folds == self.remainder


def build_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``text`` and ``label`` for the documents labelled 0 or 1 in ``labels``.

    Null and non-binary labels, null ids and ids with conflicting labels are dropped, and repeated
    labels are deduplicated. If more than ``max_examples`` labels remain, that many are sampled by id hash.
    This limit allows the labels to be broadcast, which avoids shuffling the text.
    """
    label = col(label_col).cast("int")
    valid_labels = checkpoint_eagerly(
        labels.where(label.isin(0, 1) & col(id_col).isNotNull())
        .groupBy(col(id_col).cast("long").alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("label = highest")
        .drop("highest")
    )
    if (n_labels := valid_labels.count()) > max_examples:
        hash_bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
        prefilter = (
            hash_bucket < _SAMPLING_BUCKETS * (2 * max_examples + 100) // n_labels
        )
        valid_labels = checkpoint_eagerly(
            valid_labels.where(prefilter)
            .orderBy(hash_bucket, "doc_id")
            .limit(max_examples)
        )
    return (
        select_id_and_text(docs, id_col, text_col)
        .join(broadcast(valid_labels), "doc_id")
        .select("text", "label")
    )
