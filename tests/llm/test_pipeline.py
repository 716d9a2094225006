"""Tests that each corpus pipeline stage filters out only the documents it targets."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_toxic_text,
    make_junk_text,
    make_edge_case_rows,
    make_prose,
)


def run(spark, data_dir, rows, labels):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_packs_only_clean_deduplicated_documents(spark, tmp_path):
    clean_rows = [(i, make_prose(i)) for i in range(400)]
    toxic_rows = [(i, make_toxic_text(i)) for i in range(400, 500)]
    junk_rows = [(i, make_junk_text(i)) for i in range(500, 580)]
    duplicate_rows = [
        (600 + i, make_prose(i % 5) + " More" * (i % 2)) for i in range(30)
    ]
    labels = [(i, int(i >= 400)) for i in range(0, 500, 2)] + [
        (None, 1),
        (1, None),
        (400, 1),
    ]

    packed_df = run(
        spark,
        tmp_path,
        clean_rows + toxic_rows + junk_rows + duplicate_rows + make_edge_case_rows(),
        labels,
    )
    expected_ids = [*range(400), 9004, 9005, 9005, None]
    assert collect_multiset(packed_df.filter("start = 0"), "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, [], []).collect() == []
