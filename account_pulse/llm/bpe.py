"""Byte-pair encoding (BPE) and decoding of DataFrames, without a shuffle.

Token ids are packed into one binary value per row as little-endian unsigned 32-bit integers, so Spark
can hash, slice and concatenate them without unpacking.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from account_pulse.llm.tasks import select_id_and_text, map_partitions
from account_pulse.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    validate_tokenizer_spec,
)

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

_CHARS_PER_BATCH = 2_000_000

# Each Python worker builds its lookup tables once and reuses its word cache across tasks.
_load_vocabulary = lru_cache(maxsize=1)(Vocabulary)


@dataclass(frozen=True)
class BytePairTokenizer:
    """A BPE tokenizer whose definition is broadcast to the executors."""

    definition: Broadcast
    size: int
    special_ids: dict[str, int]

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> BytePairTokenizer:
        """Load a definition, by default ``$TOKENIZER_DIR/word_bpe_49k.json``. Only the driver needs the file."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE),
            encoding="utf-8",
        ) as file:
            definition = file.read()
        spec = json.loads(definition)
        validate_tokenizer_spec(spec)
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab_size = max(*spec["model"]["vocab"].values(), *special_ids.values()) + 1
        return cls(spark.sparkContext.broadcast(definition), vocab_size, special_ids)

    def vocabulary(self) -> Vocabulary:
        return _load_vocabulary(self.definition.value)

    def encode_rows(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        """Yield each row with the text in its last field replaced by token ids. Runs on the executors."""
        rows = iter(rows)
        while True:
            batch, batch_chars = [], 0
            while batch_chars < _CHARS_PER_BATCH and (row := next(rows, None)):
                batch.append(row)
                batch_chars += 100 + len(row[-1])
            if not batch:
                return
            for row, ids in zip(
                batch, self.vocabulary().encode([row[-1] for row in batch])
            ):
                yield *row[:-1], ids


def encode_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    round_trip: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each row to ``doc_id``, ``n_tokens`` and ``ids``; ``round_trip`` adds the ``decoded`` text.

    Texts are never truncated. Null or empty text produces no tokens. Duplicate rows and null document ids
    are preserved, with one output row per input row, and empty input returns an empty DataFrame.
    """

    def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        vocabulary = tokenizer.vocabulary()
        for doc_id, ids in tokenizer.encode_rows(rows):
            encoded_row = (doc_id, len(ids) // TOKEN_ID_DTYPE.itemsize, ids)
            yield (*encoded_row, vocabulary.decode(ids)) if round_trip else encoded_row

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return map_partitions(
        select_id_and_text(docs, id_col, text_col), encode_partition, schema
    )


def decode_documents(
    encoded_docs: DataFrame,
    tokenizer: BytePairTokenizer,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Decode each row to ``doc_id`` and ``text``. Null token ids give empty text, and unknown ids are skipped."""

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        vocabulary = tokenizer.vocabulary()
        return ((doc_id, vocabulary.decode(ids or b"")) for doc_id, ids in rows)

    token_ids_df = encoded_docs.select(
        col(id_col).cast("long").alias("doc_id"), col(ids_col).alias("ids")
    )
    return map_partitions(token_ids_df, decode_partition, "doc_id long, text string")
