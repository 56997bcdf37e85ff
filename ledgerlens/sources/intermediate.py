"""Intermediate tables kept on shared storage.

Long jobs cut their lineage here: a table is written once as Parquet under the
session's checkpoint folder, so a lost executor costs the tasks it ran, not the
steps before them. Every call takes a folder of its own; the retention rule of
the checkpoint folder removes old ones. Spark knows the size of such a table, so it
broadcasts small ones by itself when they are joined.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import checkpoint_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder that nothing has used yet."""
    return f"{checkpoint_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python fewer rows at a time, as whole texts can fill a batch of the usual size.

    A size that the session sets below this one stays.
    """
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(min(int(before), BATCH_ROWS) if int(before) > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the checkpoint folder and return it re-read."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    with _small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
