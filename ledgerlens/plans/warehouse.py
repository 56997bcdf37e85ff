"""The layered payment tables, built lazily from one data folder.

``PaymentWarehouse`` wires the operators into the staging -> features ->
profiles -> mart chain. Every property is a lazy DataFrame; nothing runs
until a job writes or returns it. ``publish_mart`` stores the features once,
publishes staging, features and profiles as views over that stored table,
writes the mart as a stored table and runs the data tests on them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import customers, features, mart, payments, quality
from ledgerlens.session import dataset_tag, store_dir
from ledgerlens.sources import tables
from ledgerlens.sources.store import TableStore, input_fingerprint

STAGING_COLUMNS = (
    "transaction_hour", "transaction_type", "amount", "sender_id", "sender_balance_before",
    "sender_balance_after", "receiver_id", "receiver_balance_before", "receiver_balance_after",
    "is_fraud", "is_flagged_fraud",
)


class PaymentWarehouse:
    """Lazy tables for one input folder, with a store for published results."""

    def __init__(self, spark: SparkSession, data_dir: str, raw: DataFrame | None = None,
                 payments: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._raw = raw
        self._payments = payments

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self.spark, f"{store_dir(self.spark)}/{dataset_tag(self.data_dir)}")

    @cached_property
    def input_tag(self) -> str:
        """Names the deliveries as they are now; new ones give another name."""
        return input_fingerprint(self.spark, [tables.table_path(self.data_dir, "raw_payments")])

    @cached_property
    def raw(self) -> DataFrame:
        if self._raw is not None:
            return self._raw
        return tables.raw_payments(self.spark, self.data_dir)

    @cached_property
    def payments(self) -> DataFrame:
        if self._payments is not None:
            return self._payments
        return payments.dedupe_payments(self.raw)

    @cached_property
    def staged(self) -> DataFrame:
        return payments.stage_payments(self.payments)

    @cached_property
    def rejected(self) -> DataFrame:
        return payments.rejected_payments(self.payments)

    @cached_property
    def features(self) -> DataFrame:
        return features.add_transaction_features(self.staged)

    @cached_property
    def profiles(self) -> DataFrame:
        return customers.customer_aggregates(self.features)

    @cached_property
    def mart(self) -> DataFrame:
        return mart.build_mart(self.features, self.profiles)

    def publish_mart(self, table_name: str = "mart_transactions",
                     run_tests: bool = True) -> DataFrame:
        """Store the mart (replacing the previous one) and run the data tests.

        The features are written once and everything downstream reads that
        stored copy, so deduplication and rounding run a single time.
        """
        stored_features = self.store.publish(self.features, f"{table_name}_features")
        staged_view = stored_features.select("txn_id", *STAGING_COLUMNS)
        profiles = customers.customer_aggregates(stored_features)
        # Another mart, such as a relabelled one, has views of its own.
        prefix = "" if table_name == "mart_transactions" else f"{table_name}_"
        staged_view.createOrReplaceTempView(f"{prefix}stg_transactions")
        stored_features.createOrReplaceTempView(f"{prefix}int_transaction_features")
        profiles.createOrReplaceTempView(f"{prefix}int_customer_aggregates")
        stored_mart = self.store.publish(mart.build_mart(stored_features, profiles), table_name)
        stored_mart.createOrReplaceTempView(table_name)
        self.store.publish(self.spark.createDataFrame([(self.input_tag,)], "input string"),
                           f"{table_name}_input")
        if run_tests:
            results = quality.run_data_tests({
                "stg_transactions": staged_view,
                "int_transaction_features": stored_features,
                "mart_transactions": stored_mart,
            })
            self.store.publish(results, f"{table_name}_data_tests")
        return stored_mart

    def current_mart(self) -> DataFrame:
        """The stored mart, built anew if deliveries have changed since it was written."""
        noted = self.store.read_or_none("mart_transactions_input")
        if noted is None or noted.first().input != self.input_tag:
            return self.publish_mart(run_tests=False)
        return self.store.read("mart_transactions")
