"""Customer profiles kept in a stored table and updated batch by batch."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import customers, features, payments
from ledgerlens.sources.buckets import BucketTable, bucket_count
from ledgerlens.sources.store import BatchLog


class StoredProfiles:
    """One profile per sender, stored with the sums and counts it comes from.

    A batch of new payments is first reduced to one row per sender. Merging it
    reads and writes only the buckets of those senders, so the work of a batch
    depends on its senders and not on the payments before it. A batch added again
    under the same id, after a stop, replaces what it wrote.
    """

    def __init__(self, spark: SparkSession, root: str, raw_schema):
        self.spark = spark
        sums = customers.profile_partials(features.add_transaction_features(
            payments.stage_payments(spark.createDataFrame([], raw_schema))))
        self._sums_schema = sums.schema
        self.added = BatchLog(spark, f"{root}/added_sums")
        self.table = BucketTable(spark, f"{root}/profiles",
                                 customers.profiles_with_sums(sums).schema,
                                 bucket_count(spark, root))

    def holds(self, batch_id: int) -> bool:
        return batch_id in self.table.log.committed()

    def add(self, new_features: DataFrame, batch_id: int) -> None:
        """Merge payments not counted before into the profiles of earlier batches."""
        self.added.write(customers.profile_partials(new_features), batch_id)
        added = (self.spark.read.schema(self._sums_schema)
                 .parquet(self.added.committed()[batch_id]))
        touched = self.table.buckets_with(added, "sender_id")
        stored = self.table.read(batch_id, touched).select("sender_id", "sums.*")
        merged = customers.profiles_with_sums(customers.merge_partials(stored, added))
        self.table.write(merged, self.table.bucket_of("sender_id"), batch_id)

    def read(self, below: int | None = None, buckets: Collection[int] | None = None) -> DataFrame:
        return self.table.read(below, buckets).drop("sums")
