"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table. ``run`` writes a
stage's table and reads it back before the next, so a lost executor or a
restart repeats one stage at most. All stages but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import mark_copies
from ledgerlens.llm.near_duplicates import join_near_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import classify
from ledgerlens.llm.repeated_passages import remove_repeats
from ledgerlens.llm.vocabulary import tokenizer_file
from ledgerlens.sources.intermediate import stored
from ledgerlens.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose id ``dropped`` names."""
    dropped = stored(dropped.select("doc_id").where("doc_id IS NOT NULL").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def _with_every_id(stage: Callable) -> Callable:
    """Give rows with a null doc_id an id of their own while ``stage`` decides on them.

    These ids are above all others, so a row that has an id stays before one without.
    """
    @wraps(stage)
    def decide(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        if not docs.where("doc_id IS NULL").head(1):
            return stage(spark, docs, data_dir)
        highest = max(docs.agg(F.max("doc_id")).head()[0] or 0, 1 << 62)
        own = F.lit(highest + 1) + F.monotonically_increasing_id()
        named = stored(docs.withColumn("_unnamed", F.col("doc_id").isNull())
                       .withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), own)), "named")
        given = F.when(~F.col("_unnamed"), F.col("doc_id")).cast(docs.schema["doc_id"].dataType)
        return stage(spark, named, data_dir).withColumn("doc_id", given).select(docs.columns)

    return decide


@_with_every_id
def keep_fit(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    marked = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return _without(docs, classify(docs, marked=marked).where("NOT kept"))


@_with_every_id
def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return _without(docs, mark_copies(docs).where("NOT kept"))


@_with_every_id
def keep_dissimilar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, join_near_duplicates(docs).where("component_id != doc_id"))


@_with_every_id
def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; emptied ones go."""
    cut = remove_repeats(docs).where(F.length(F.trim("text")) > 0)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_fit),
    ("exact copies", keep_distinct),
    ("near duplicates", keep_dissimilar),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of ``data_dir`` through all stages."""
    table = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        table = stored(stage(spark, table, data_dir), name.replace(" ", "-"))
    return table
