"""Exact deduplication of texts as a stream with keyed state.

A streaming aggregation keeps one entry for each distinct text, for good: its
digest, the identifier of the row that stays, the file that holds that row and
the number of rows seen. The entries live in RocksDB on the executors' disks,
with their changes saved under the checkpoint folder, so a later run takes in
new rows only and still finds copies of the oldest ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.intermediate import new_folder, stored

WHITE_SPACE = "[ \\t-\\r]+"
# Without preallocated files, a partition with few texts takes little disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_white_space(text: Column) -> Column:
    """The text less blanks, tabs and line ends; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@contextmanager
def _disk_backed_state(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def update_state(spark: SparkSession, digests_path: str, state_path: str) -> DataFrame:
    """Take new files of ``digests_path`` into the state and return all its entries.

    The state at ``state_path`` remembers which files it has seen.
    """
    schema = spark.read.parquet(digests_path).schema
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id", "file"))
    entries = (spark.readStream.schema(schema).parquet(digests_path)
               .groupBy("digest").agg(best.alias("best"), F.count("*").alias("n")))
    with _disk_backed_state(spark):
        (entries.writeStream.format("noop").outputMode("update")
         .option("checkpointLocation", state_path).trigger(availableNow=True)
         .start().awaitTermination())
        state = spark.read.format("statestore").load(state_path)
    return state.select(
        F.col("key.digest").alias("digest"), F.col("value").alias("value"))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Find rows whose texts are equal but for white space.

    Returns one row per input row: the id, ``keep_id`` (the row that stays: the
    one with the most characters, then the smallest id), ``group_size``,
    ``kept`` and ``text_digest``. Null and empty texts are equal. Rows that
    repeat an id, null included, stay or go together. Texts that share a digest
    are compared in full; a collision stops the job with a ValueError.
    """
    spark = docs.sparkSession
    text = without_white_space(F.col(text_column))
    folder = new_folder(spark, "digests")
    docs.select(F.col(id_column).alias("doc_id"),
                F.char_length(F.coalesce(F.col(text_column), F.lit(""))).alias("n_chars"),
                F.input_file_name().alias("file"), digest(text).alias("digest"),
                ).write.parquet(folder)
    entries = stored(update_state(spark, folder, new_folder(spark, "dedup-state")), "entries")
    groups = entries.select("digest", F.col("value.min.doc_id").alias("keep_id"),
                            F.col("value.count").alias("group_size"))
    marked = spark.read.parquet(folder).join(groups, "digest")

    # Ids can repeat with other texts, so a text is looked up by both.
    hits = marked.where("group_size > 1").select(
        F.col("doc_id").alias("hit_id"), F.col("digest").alias("hit")).distinct()
    own = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), digest(text).alias("digest"))
    told_apart = (own.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("digest") == F.col("hit")),
                           "left_semi").groupBy("digest")
                  .agg(F.min("text").alias("first"), F.max("text").alias("last"))
                  .where("first != last").select("digest").head(1))
    if told_apart:
        raise ValueError(f"different texts share the digest {told_apart[0].digest}")

    return marked.select(F.col("doc_id").alias(id_column), "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.col("digest").alias("text_digest"))
