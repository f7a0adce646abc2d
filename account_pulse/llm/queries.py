"""Queries that run each corpus operator on a full table in a data directory, with default parameters.

Every query takes ``(spark, data_dir)``. The directory contains ``documents`` (``doc_id``, ``text``), ``labels``
(``doc_id``, ``quality``, ``toxic``), ``pages`` (``page_id``, ``url``) and ``embeddings`` (``vec_id``,
``embedding``) as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, sha2, when

from account_pulse.llm.bpe import BytePairTokenizer, encode_documents
from account_pulse.llm.embedding_duplicates import find_embedding_duplicate_groups
from account_pulse.llm.examples import HeldOutFold, build_labelled_examples
from account_pulse.llm.licenses import match_licenses
from account_pulse.llm.near_duplicates import find_near_duplicate_groups
from account_pulse.llm.packing import chunk_documents, pack_chunks
from account_pulse.llm.quality import fit_quality
from account_pulse.llm.toxicity import fit_toxicity
from account_pulse.llm.training_shards import write_training_shards
from account_pulse.llm.url_filter import ALLOW, BLOCK, UrlRule, url_verdict
from account_pulse.sources.tables import get_source_path
from account_pulse.sources.workspace import make_unique_path

# Scores at or above this threshold predict label 1.
PREDICTION_THRESHOLD = 0.5

# These folds are held out for evaluation; the classifiers never see their labels.
TOXICITY_FOLD = HeldOutFold(folds=5, remainder=0)
QUALITY_FOLD = HeldOutFold(folds=3, remainder=1)

SITE_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Gambling, drug and adult hosts, and non-content pages. These apply only when no site rule matches.
SPAM_HOSTS = (
    "*casino*",
    "*poker*",
    "*betting*",
    "*-bets.*",
    "*pills*",
    "*viagra*",
    "*porn*",
    "*xxx*",
)
SERVICE_PATHS = ("*/wp-admin/", "*/wp-login.php", "*/cgi-bin/", "*/checkout/")
FALLBACK_RULES = (
    *(UrlRule(BLOCK, host, priority=-1) for host in SPAM_HOSTS),
    *(UrlRule(BLOCK, "*", path, priority=-1) for path in SERVICE_PATHS),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_source_path(data_dir, table))


def toxicity_verdict(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a toxicity model, excluding its held-out fold, and return a column that scores ``text``."""
    return fit_toxicity(
        build_labelled_examples(docs, labels.where(~TOXICITY_FOLD.holds()), "toxic")
    ).verdict()


def quality_verdict(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a quality model, excluding its held-out fold, and return a column that scores ``text``."""
    return fit_quality(
        build_labelled_examples(docs, labels.where(~QUALITY_FOLD.holds()), "quality")
    ).verdict()


def _build_predictions(
    docs: DataFrame, score_struct: Column, fold: HeldOutFold
) -> DataFrame:
    scored_df = docs.select("doc_id", score_struct.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    predicted = (col("score") >= PREDICTION_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        fold.holds().alias("held_out"),
        "score",
        predicted,
        *scored_df.columns[2:],
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(read(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, with the deciding site ``rule`` or else the ``fallback`` wildcard."""
    verdict = url_verdict(SITE_RULES + FALLBACK_RULES).alias("url")
    pages = (
        read(spark, data_dir, "pages")
        .select("page_id", verdict)
        .select("page_id", "url.*")
    )
    rule, fallback = (
        when(condition, col("rule"))
        for condition in (col("priority") >= 0, col("priority") < 0)
    )
    return pages.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        fallback.alias("fallback"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, with the passages behind the score."""
    docs = read(spark, data_dir, "documents")
    return _build_predictions(
        docs, toxicity_verdict(docs, read(spark, data_dir, "labels")), TOXICITY_FOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good-quality text."""
    docs = read(spark, data_dir, "documents")
    return _build_predictions(
        docs, quality_verdict(docs, read(spark, data_dir, "labels")), QUALITY_FOLD
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence (null if none) and all its ``matches``."""
    matches_df = read(spark, data_dir, "documents").select(
        "doc_id", match_licenses().alias("matches")
    )
    best = get("matches", 0)
    return matches_df.select(
        "doc_id",
        best["license"].alias("license"),
        best["dice"].alias("dice"),
        "matches",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and group at cosine similarity >= 0.9, and whether it is the one to keep."""
    return find_embedding_duplicate_groups(read(spark, data_dir, "embeddings"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each chunk a sequence and offset. Token ids are replaced by a checksum to avoid shuffling them."""
    chunks = chunk_documents(docs, BytePairTokenizer.load(docs.sparkSession))
    return pack_chunks(
        chunks.select(
            "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document chunk after best-fit packing into 4,096-token sequences."""
    return build_packing_plan(read(spark, data_dir, "documents"))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    encoded = encode_documents(
        read(spark, data_dir, "documents"),
        BytePairTokenizer.load(spark),
        round_trip=True,
    )
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def training_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token shards in training order, by default to the shared directory; return the index."""
    docs = read(spark, data_dir, "documents")
    tokenizer = BytePairTokenizer.load(spark)
    return write_training_shards(
        docs, tokenizer, output_dir or make_unique_path(spark, "training-shards")
    )
