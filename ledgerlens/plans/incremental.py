"""Keeping the mart and the customer profiles current from new deliveries.

Both are stored in sender buckets. A run reads only deliveries received after
the stored high-water mark, drops payments already seen, and rewrites the
buckets of the senders that paid. Its run record, written last, is the commit
point: what a run without a record wrote is ignored, and a rerun replaces it,
so a stop at any moment loses nothing and doubles nothing.

Profiles are always finished from merged sums and counts, never from rounded
means, so any split of the deliveries into runs gives the full-build result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from ledgerlens.operators import features, mart, payments
from ledgerlens.plans.stored_profiles import StoredProfiles
from ledgerlens.sources.buckets import BucketTable
from ledgerlens.sources.store import BatchLog

RUN_SCHEMA = StructType([StructField("run_id", LongType()),
                         StructField("high_water", TimestampType())])


class IncrementalMart:
    """The mart in ``root``, fed from a raw deliveries DataFrame.

    A payment changes the profile columns of every row of its sender, so a run
    rewrites the buckets of the senders it touches and leaves the files of the
    others alone. Payments without a sender have no profile and never change:
    each run puts its own in a bucket that no later run writes.
    """

    def __init__(self, spark: SparkSession, raw: DataFrame, root: str):
        self.spark = spark
        self.raw = raw
        root = root.rstrip("/")
        self.runs = BatchLog(spark, f"{root}/runs")
        self.payments = BatchLog(spark, f"{root}/payments")
        self.profiles = StoredProfiles(spark, root, raw.schema)
        empty = _features_of(spark.createDataFrame([], raw.schema))
        self.table = BucketTable(spark, f"{root}/mart",
                                 mart.build_mart(empty, self.profiles.read(below=0)).schema,
                                 self.profiles.table.n_buckets)

    def _last_run(self) -> tuple[int, datetime | None]:
        rows = self.runs.read(RUN_SCHEMA).collect()
        if not rows:
            return -1, None
        last = max(rows, key=lambda r: r.run_id)
        return last.run_id, last.high_water

    def refresh(self, until: datetime | None = None) -> DataFrame:
        """Process deliveries received after the stored mark (and up to ``until``)."""
        last_id, high_water = self._last_run()
        run_id = last_id + 1
        new = self.raw
        if high_water is not None:
            new = new.where(F.col("received_at") > F.lit(high_water))
        if until is not None:
            new = new.where(F.col("received_at") <= F.lit(until))
        mark = new.agg(F.max("received_at")).first()[0]
        if mark is None:
            return self.mart()
        firsts = payments.drop_seen(payments.dedupe_payments(new),
                                    self.payments.read(self.raw.schema, below=run_id))
        self.payments.write(firsts.sortWithinPartitions("txn_id"), run_id)
        batch = self.spark.read.schema(self.raw.schema).parquet(self.payments.committed()[run_id])
        new_features = _features_of(batch)
        self.profiles.add(new_features, run_id)
        self._rewrite_touched(new_features, run_id)
        # The run record is the commit point of everything written above.
        self.runs.write(self.spark.createDataFrame([(run_id, mark)], RUN_SCHEMA), run_id)
        return self.mart()

    def _rewrite_touched(self, new_features: DataFrame, run_id: int) -> None:
        sender = F.col("sender_id")
        touched = self.table.buckets_with(new_features.where(sender.isNotNull()), "sender_id")
        columns = ["txn_id", *mart.MART_FEATURE_COLUMNS]
        rows = (self.table.read(run_id, touched).select(columns)
                .unionByName(new_features.select(columns)))
        bucket = (F.when(sender.isNull(), F.lit(-1 - run_id))
                  .otherwise(self.table.bucket_of("sender_id")))
        self.table.write(mart.build_mart(rows, self.profiles.read(run_id + 1, touched)),
                         bucket, run_id)

    def mart(self) -> DataFrame:
        """The stored mart as of the last finished run."""
        last_id, _ = self._last_run()
        return self.table.read(below=last_id + 1)


def merge_profiles_after_cut(raw: DataFrame, cut: datetime, profiles: StoredProfiles) -> DataFrame:
    """Stored profiles of deliveries before ``cut``, merged with the deliveries from then on.

    The stored side is built on first use and kept. Payments delivered before the
    cut are not counted again, so the result equals a full recompute.
    """
    before = raw.where(F.col("received_at") < F.lit(cut))
    if not profiles.holds(0):
        profiles.add(_features_of(payments.dedupe_payments(before)), 0)
    after = payments.dedupe_payments(raw.where(F.col("received_at") >= F.lit(cut)))
    profiles.add(_features_of(payments.drop_seen(after, before)), 1)
    return profiles.read()


def _features_of(deduplicated: DataFrame) -> DataFrame:
    return features.add_transaction_features(payments.stage_payments(deduplicated))
