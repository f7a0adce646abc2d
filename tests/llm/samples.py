"""Synthetic documents for the tests."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = [consonant + vowel for consonant in "bdfklmnprstv" for vowel in "aeiou"]
_STOP_WORDS = ["the", "of", "and", "to", "in", "is"]
WORDS = [
    first + second + third
    for first in _SYLLABLES[:20]
    for second in _SYLLABLES
    for third in ("", "n", "ra")
]

# Nonsense placeholders for toxic language.
TOXIC_WORDS = ["grolb", "snarx", "vurtch", "klepz"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "It's  WE'RE isn't''s 'll 1,234.5",
    "Größe naïve İstanbul ǅ ΟΔΟΣ e\u0301 J\u030c",
    "商会 𝄞 👩‍👩‍👧 ٣ ½ ² Ⅷ",
    "a\u00a0b\u2028c\x1cd\x85e\x00f\ufeff",
    "x<|endoftext|>y <|startoftext|><|ENDOFTEXT|> </w> a</w>",
    "a" * 20_001 + "!" * 5_000,
]

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = "a b row ids n_tokens length piece start score verdict kept original component_id digest label vector id"


def prose(random: Random, count: int) -> str:
    """Generate ``count`` synthetic words, split into sentences and lines."""
    words = [
        random.choice(_STOP_WORDS if random.random() < 0.3 else WORDS)
        for _ in range(count)
    ]
    return "".join(
        word + random.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        for word in words
    ).strip()


def add_toxic_words(random: Random, text: str, count: int) -> str:
    words = text.split(" ")
    for _ in range(count):
        words.insert(random.randrange(len(words)), random.choice(TOXIC_WORDS))
    return " ".join(words)


def junk(random: Random, count: int) -> str:
    """Generate low-quality text: a navigation menu, symbol-heavy text or repeated words."""
    words = prose(random, count).split()
    repeated_words = [word for word in words[: count // 4 + 1] for _ in range(4)]
    return random.choice(
        [
            " | ".join(words),
            " ".join(word + random.choice("#$*") * 3 for word in words),
            " ".join(repeated_words),
        ]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS.split()})


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus the ``CONFLICTING_COLUMNS``."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    )


def make_labelled_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of ``text`` and ``label``."""
    texts = pa.array([row[0] for row in rows], pa.string())
    labels = pa.array([row[1] for row in rows], pa.int32())
    return spark.createDataFrame(pa.table({"text": texts, "label": labels}))


def evaluate_column(spark: SparkSession, column, texts) -> list:
    """Evaluate a column expression over ``text`` for each input and return the results in input order."""
    rows = make_documents_df(spark, enumerate(texts)).select("doc_id", column).collect()
    return [value for _, value in sorted(rows, key=lambda row: row[0])]
