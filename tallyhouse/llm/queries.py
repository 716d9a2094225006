"""Corpus operators configured with production settings, to be run on a directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Vocabulary files are loaded from the directory set in
the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from tallyhouse.llm.batches import limit_arrow_batches
from tallyhouse.llm.bpe import encode_documents
from tallyhouse.llm.embedding_dedup import GridOptions, link_embeddings
from tallyhouse.llm.jaccard_join import JoinOptions, link_documents
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pre_tokens import resolve_tokenizer_path
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.toxicity import fit_from_labels, score_toxicity
from tallyhouse.llm.url_filter import ALLOW, BLOCK, Rule, classify_pages

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 4096


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table and limit the session's Arrow batch size so large rows can be passed to Python."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from classifier training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to its host's link graph reputation."""
    return classify_pages(read(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on heuristic labels, and flag the documents to keep."""
    return score_quality(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a classifier trained on confirmed examples, and flag the held-out documents."""
    documents = read(spark, data_dir, "documents")
    model = fit_from_labels(
        documents.filter(~is_held_out()),
        read(spark, data_dir, "labels").filter(~is_held_out()),
    )
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_VOCABULARY),
        END_OF_DOCUMENT,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read(spark, data_dir, "documents"),
        resolve_tokenizer_path("piece_bpe_32k.model"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label, and flag the one to keep in each cluster."""
    return link_embeddings(
        read(spark, data_dir, "embeddings"), GridOptions(threshold=0.93)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    documents = read(spark, data_dir, "documents")
    return encode_documents(
        documents, resolve_tokenizer_path("word_bpe_49k.json"), with_decoded=True
    ).select(
        "doc_id",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, transitively linking pairs with four-word shingle Jaccard similarity >= 0.85."""
    return link_documents(
        read(spark, data_dir, "documents"), JoinOptions(words=4, threshold=0.85)
    )
