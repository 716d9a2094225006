"""Turn raw documents into packed training sequences after removing low-quality, toxic and near-duplicate texts.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///packed

Each stage takes a session, the previous stage's output, and the input table directory. Filter stages return the
retained rows unchanged, with all input columns. Every stage accepts an empty table.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tallyhouse.llm.batches import limit_arrow_batches
from tallyhouse.llm.jaccard_join import JoinOptions, drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pre_tokens import resolve_tokenizer_path
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY, read
from tallyhouse.llm.toxicity import drop_toxic, fit_from_labels
from tallyhouse.session import create_session
from tallyhouse.sources.scratch import materialize_result


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts the weak-label classifier rejects, including null and empty ones. Duplicates get the same result."""
    limit_arrow_batches(spark)
    return drop_low_quality(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts flagged by a classifier trained on the toxic rows of `labels`. Null and empty texts are kept."""
    limit_arrow_batches(spark)
    return drop_toxic(docs, fit_from_labels(docs, read(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id per group. Texts without words are all kept."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, JoinOptions(words=5, threshold=0.8))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed document chunks with their ids and sequence positions. A null text yields only an end token."""
    limit_arrow_batches(spark)
    chunks = pack_documents(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", quality),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet on shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(create_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
