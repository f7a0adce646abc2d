"""Test corpus queries end to end against reference SQL, the tokenizers library and held-out labels."""

from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from account_pulse.llm import queries, reference_sql
from account_pulse.llm.vocabulary import TOKEN_ID_DTYPE
from tests.helpers import assert_tables_equal, collect_rows


@pytest.mark.parametrize(
    "query, sql, table",
    [
        (queries.near_duplicates, reference_sql.NEAR_DUPLICATES, "documents"),
        (queries.url_verdicts, reference_sql.URL_VERDICTS, "pages"),
    ],
    ids=["near_duplicates", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, typical_dir, query, sql, table):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{typical_dir}/{table}.parquet").create_view(table)
        assert_tables_equal(
            query(spark, typical_dir).toArrow(), conn.sql(sql).to_arrow_table()
        )


def test_token_queries_preserve_all_token_ids(spark, small_dir, expected_ids):
    docs = queries.read(spark, small_dir, "documents").collect()
    ids_by_doc = {
        doc.doc_id: np.array([*expected_ids(doc.text), 1], TOKEN_ID_DTYPE)
        for doc in docs
    }
    digests = collect_rows(
        queries.token_round_trips(spark, small_dir), "doc_id", "n_tokens", "ids_sha256"
    )
    assert digests == sorted(
        (doc_id, len(ids) - 1, sha256(ids[:-1]).hexdigest())
        for doc_id, ids in ids_by_doc.items()
    )

    packed_df = queries.packed_sequences(spark, small_dir)
    total_tokens = sum(map(len, ids_by_doc.values()))
    expected_chunks = [
        (doc_id, start, crc32(ids[start : start + 4096]))
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 4096)
    ]
    assert collect_rows(packed_df, "doc_id", "start", "ids_crc32") == sorted(
        expected_chunks
    )
    assert (
        packed_df.select("sequence_id").distinct().count() <= total_tokens // 4096 + 2
    )
    assert (
        queries.training_order(spark, small_dir).agg(F.sum("n_tokens")).first()[0]
        == total_tokens
    )


@pytest.mark.parametrize(
    "query, label, fold",
    [
        (queries.toxicity_scores, "toxic", (5, 0)),
        (queries.quality_scores, "quality", (3, 1)),
    ],
)
def test_classifier_is_accurate_on_held_out_fold_without_leakage(
    spark, typical_dir, tmp_path, query, label, fold
):
    scores = query(spark, typical_dir).toPandas()
    labels = queries.read(spark, typical_dir, "labels").toPandas()
    assert list(scores["held_out"]) == [
        crc32(str(doc_id).encode()) % fold[0] == fold[1] for doc_id in scores["doc_id"]
    ]
    held_out = scores[scores["held_out"]].merge(labels, on="doc_id")
    assert (held_out["predicted"] == held_out[label]).mean() >= 0.95

    labels.loc[labels["doc_id"].isin(held_out["doc_id"]), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{typical_dir}/documents.parquet")
    assert list(query(spark, str(tmp_path)).toPandas()["score"]) == pytest.approx(
        list(scores["score"])
    )


def test_detects_license_in_every_document_with_notice_line(spark, typical_dir):
    docs_df = queries.read(spark, typical_dir, "documents")
    results = (
        queries.document_licenses(spark, typical_dir).join(docs_df, "doc_id").collect()
    )
    assert len(results) == docs_df.count()
    with_notice = [
        doc
        for doc in results
        if "Released under the MIT License." in doc.text.split("\n")
    ]
    assert with_notice and all(doc.license == "MIT" for doc in with_notice)
    assert all(
        doc.license is None
        for doc in results
        if "icense" not in doc.text and "reserved" not in doc.text
    )
