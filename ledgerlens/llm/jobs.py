"""Corpus jobs over the input tables; each takes (spark, data_dir).

``data_dir`` holds ``documents``, ``pages``, ``embeddings`` and ``labels`` as
``<name>.parquet``. Vocabulary files come from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_bpe,
    exact_dedup,
    exact_search,
    filter_audit,
    near_duplicates,
    packing,
    page_text,
    quality,
    repeated_passages,
    token_counts,
    word_bpe,
)
from ledgerlens.llm.vocabulary import tokenizer_file
from ledgerlens.sources.tables import read_table


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, white space aside."""
    marked = exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))
    return marked.withColumnRenamed("text_digest", "text_sha256")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document under the word-level vocabulary."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                     tokenizer_file("word_bpe_49k.json"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_bpe.round_trip_digests(read_table(spark, data_dir, "documents"),
                                       tokenizer_file("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return exact_search.top_k(read_table(spark, data_dir, "embeddings"),
                              F.col("vec_id") % 100 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word shingles."""
    return near_duplicates.join_near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text less the passages that earlier documents hold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit for training, by a scorer trained on weak labels."""
    marked = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return quality.classify(read_table(spark, data_dir, "documents"), marked=marked)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(read_table(spark, data_dir, "pages"))


def word_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's word-level token ids and of the text they decode to."""
    return word_bpe.encode_documents(read_table(spark, data_dir, "documents"),
                                     tokenizer_file("word_bpe_49k.json"), digests=True)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    return filter_audit.audit_orders(filter_audit.failure_counts(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
