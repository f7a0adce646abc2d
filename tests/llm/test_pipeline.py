"""End-to-end pipeline tests on a synthetic corpus seeded with toxic, low-quality and duplicate documents."""

from random import Random

import corpus_pipeline
from tests.helpers import make_df, collect_rows
from tests.llm.samples import make_documents_df, junk, prose, add_toxic_words


def run(spark, data_dir, rows, labels):
    docs_df = make_documents_df(spark, rows)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == docs_df.columns for df in stage_dfs)
    return [
        [doc_id for (doc_id,) in collect_rows(df, "doc_id")]
        for df in [*stage_dfs, packed_df.where("piece = 0")]
    ]


def test_stages_remove_toxic_low_quality_and_duplicate_documents(spark, tmp_path):
    random = Random(1)
    clean = [
        *(prose(random, random.randint(80, 300)) for _ in range(299)),
        prose(random, 50_000),
    ]
    toxic = [add_toxic_words(random, prose(random, 150), 4) for _ in range(100)]
    low_quality = [*(junk(random, 150) for _ in range(97)), None, "", " "]
    duplicates = [clean[0], clean[1].upper().capitalize(), clean[2] + " one more"]
    rows = [*enumerate([*clean, *toxic, *low_quality, *duplicates]), (5, clean[5])]
    labels = [
        *((n, int(n < 400), int(300 <= n < 400)) for n in range(0, 497, 2)),
        (1, None, None),
    ]
    non_toxic_ids, high_quality_ids, deduplicated_ids, packed_ids = run(
        spark, tmp_path, rows, labels
    )
    assert non_toxic_ids == sorted([5, *range(300), *range(400, 503)])
    assert high_quality_ids == sorted([5, *range(300), *range(500, 503)])
    assert deduplicated_ids == packed_ids == list(range(300))


def test_removes_only_blank_texts_and_duplicates_without_labels(spark, tmp_path):
    ids_by_stage = run(
        spark, tmp_path, [(1, "a b"), (2, "A b"), (3, None), (None, "c")], []
    )
    assert ids_by_stage == [[None, 1, 2, 3], [None, 1, 2], [None, 1], [None, 1]]


def test_handles_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, [], [(1, 1, 0)]) == [[]] * 4
