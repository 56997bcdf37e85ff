"""Tables kept in buckets of a key, where an update writes only the buckets it changes."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.store import BatchLog, read_text, write_text


def bucket_count(spark: SparkSession, root: str) -> int:
    """How many buckets the tables under ``root`` have.

    Set when the folder is first used, from ``spark.sql.shuffle.partitions``, and
    kept from then on, as rows have to be found where earlier runs put them.
    """
    path = f"{root}/bucket_count"
    noted = read_text(spark, path)
    if not noted:
        noted = spark.conf.get("spark.sql.shuffle.partitions")
        write_text(spark, path, noted)
    return int(noted)


class BucketTable:
    """A table in numbered buckets; each batch writes the buckets it changes, whole.

    Readers take every bucket from the newest batch that wrote it, so the files of
    untouched buckets stay as they are. A bucket may be large: its rows are spread
    over as many tasks and files as their size asks for.
    """

    def __init__(self, spark: SparkSession, root: str, schema, n_buckets: int):
        self.spark = spark
        self.schema = schema
        self.n_buckets = n_buckets
        self.log = BatchLog(spark, root)

    def bucket_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.n_buckets)).cast("int")

    def buckets_with(self, rows: DataFrame, key: str) -> set[int]:
        """The buckets that the keys of ``rows`` belong to."""
        return {r[0] for r in rows.select(self.bucket_of(key)).distinct().collect()}

    def folders(self, below: int | None = None) -> dict[int, str]:
        """Bucket -> folder of its current rows, as of the batches before ``below``."""
        current = {}
        for batch, path in sorted(self.log.committed().items()):
            if below is None or batch < below:
                current.update((int(name.split("=", 1)[1]), f"{path}/{name}")
                               for name in self.log.subfolders(path) if name.startswith("bucket="))
        return current

    def read(self, below: int | None = None, buckets: Collection[int] | None = None) -> DataFrame:
        paths = [p for b, p in self.folders(below).items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, rows: DataFrame, bucket: Column, batch_id: int) -> None:
        """Store ``rows`` as the new content of the buckets they lie in."""
        placed = rows.withColumn("bucket", bucket).hint("rebalance", F.col("bucket"))
        self.log.write(placed, batch_id, partition_by=("bucket",))
