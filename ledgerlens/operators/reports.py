"""Report tables over staged payments, the mart and customer profiles.

Every report is a grouped aggregation of sums and counts, which Spark
pre-aggregates inside each map task, so hot senders, receivers or hours only
ship one partial row per task. Top-k reports use an ordered limit, planned as
a per-partition top-k merged at the end, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.money import exact_mean, percent_of, zero_cents
from ledgerlens.functions.signals import day_of_span, hour_end, in_span

MONEY_SUM = DecimalType(28, 2)


def _money_sum(c: Column) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def _fraud_amount() -> Column:
    return F.coalesce(_money_sum(F.when(F.col("is_fraud") == 1, F.col("amount"))), zero_cents())


def _n_fraud() -> Column:
    return F.count_if(F.col("is_fraud") == 1).cast("bigint")


def transaction_overview(mart: DataFrame) -> DataFrame:
    """Count, total, mean amount and frauds per transaction type and time of day."""
    g = mart.groupBy("transaction_type", "time_of_day").agg(
        F.count(F.lit(1)).alias("n_txn"), _money_sum(F.col("amount")).alias("total_amount"),
        _n_fraud().alias("n_fraud"))
    return g.select("transaction_type", "time_of_day", F.col("n_txn").cast("bigint"),
                    "total_amount", exact_mean(F.col("total_amount"), F.col("n_txn"))
                    .alias("avg_amount"), "n_fraud")


def fraud_analysis(mart: DataFrame) -> DataFrame:
    """Fraud count, rate and amount by type, by zero closing balance and by amount category.

    Each row is expanded to its three (dimension, value) pairs before one
    grouped aggregation, so the mart is scanned once.
    """
    dims = F.array(
        F.struct(F.lit("transaction_type").alias("dimension"),
                 F.col("transaction_type").alias("value")),
        F.struct(F.lit("sender_balance_zero").alias("dimension"),
                 F.col("sender_balance_zero").cast("string").alias("value")),
        F.struct(F.lit("amount_category").alias("dimension"),
                 F.col("amount_category").alias("value")),
    )
    expanded = mart.select(F.inline(dims), "is_fraud", "amount")
    g = expanded.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_txn"), _n_fraud().alias("n_fraud"),
        _fraud_amount().alias("fraud_amount"))
    return g.select("dimension", "value", "n_txn", "n_fraud",
                    percent_of(F.col("n_fraud"), F.col("n_txn"), DecimalType(5, 2))
                    .alias("fraud_rate_percent"), "fraud_amount")


def customer_intelligence(profiles: DataFrame) -> DataFrame:
    """Customers, transactions, spend and fraud rate per value segment."""
    g = profiles.groupBy("customer_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers"),
        F.sum("total_transactions").cast("bigint").alias("n_transactions"),
        _money_sum(F.col("total_spend")).alias("total_spend"),
        F.sum(F.coalesce(F.col("total_fraud_transactions"), F.lit(0))).cast("bigint")
        .alias("n_fraud"))
    return g.select("customer_segment", "n_customers", "n_transactions", "total_spend",
                    exact_mean(F.col("total_spend"), F.col("n_customers"), MONEY_SUM)
                    .alias("avg_spend"), "n_fraud",
                    percent_of(F.col("n_fraud"), F.col("n_transactions"))
                    .alias("fraud_rate_percent"))


def hourly_volume(staged: DataFrame) -> DataFrame:
    """Counts, money, frauds and legacy flags per hour value (odd hours included)."""
    return staged.groupBy("transaction_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_txn"),
        _money_sum(F.col("amount")).alias("total_amount"), _n_fraud().alias("n_fraud"),
        F.count_if(F.col("is_flagged_fraud") == 1).cast("bigint").alias("n_flagged"))


def daily_fraud_trend(staged: DataFrame) -> DataFrame:
    """Transactions, frauds, fraud rate and fraud amount per day of the span."""
    g = (staged.where(in_span(F.col("transaction_hour")))
         .groupBy(day_of_span(F.col("transaction_hour")).alias("day"))
         .agg(F.count(F.lit(1)).cast("bigint").alias("n_txn"), _n_fraud().alias("n_fraud"),
              _fraud_amount().alias("fraud_amount")))
    return g.select("day", "n_txn", "n_fraud",
                    (F.col("n_fraud").cast("double") / F.col("n_txn").cast("double"))
                    .alias("fraud_rate"), "fraud_amount")


def sender_daily_activity(staged: DataFrame) -> DataFrame:
    """Per sender and day: transactions, money, frauds, first and last hour."""
    return (staged.where(in_span(F.col("transaction_hour")))
            .groupBy("sender_id", day_of_span(F.col("transaction_hour")).alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_txn"),
                 _money_sum(F.col("amount")).alias("total_amount"), _n_fraud().alias("n_fraud"),
                 F.min("transaction_hour").alias("first_hour"),
                 F.max("transaction_hour").alias("last_hour")))


def _ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_senders_by_spend(profiles: DataFrame, k: int = 100) -> DataFrame:
    """The k senders with the largest total spend, ties by sender id."""
    order = [F.col("total_spend").desc(), F.col("sender_id").asc()]
    top = _ranked_top(profiles.where(F.col("sender_id").isNotNull()), order, k)
    return top.select("rank", "sender_id", "total_spend", "total_transactions",
                      "fraud_rate_percent", "customer_segment")


def top_fraud_receivers(staged: DataFrame, k: int = 50) -> DataFrame:
    """The k receivers of the most fraudulent payments, with money and distinct senders."""
    fraud = staged.where((F.col("is_fraud") == 1) & F.col("receiver_id").isNotNull())
    g = fraud.groupBy("receiver_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_fraud"),
        _money_sum(F.col("amount")).alias("fraud_amount"),
        F.count_distinct("sender_id").cast("bigint").alias("n_senders"))
    order = [F.col("n_fraud").desc(), F.col("fraud_amount").desc(), F.col("receiver_id").asc()]
    return _ranked_top(g, order, k).select("rank", "receiver_id", "n_fraud", "fraud_amount",
                                           "n_senders")


def flagged_vs_fraud(staged: DataFrame) -> DataFrame:
    """Rows per combination of legacy flag and fraud label, nulls included."""
    return staged.groupBy("is_flagged_fraud", "is_fraud").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))


LATENESS_BANDS = ("within_1h", "within_24h", "later", "unknown")


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Deliveries and distinct transactions per lateness band, all four bands present."""
    step = F.col("step")
    lag_seconds = (F.unix_micros(F.col("received_at")) - F.unix_micros(hour_end(step))) / 1e6
    band = (F.when(step.isNull() | ~in_span(step), F.lit("unknown"))
             .when(lag_seconds <= 3600, F.lit("within_1h"))
             .when(lag_seconds <= 86400, F.lit("within_24h"))
             .otherwise(F.lit("later")))
    counts = (raw.select(band.alias("band"), "txn_id").groupBy("band")
              .agg(F.count(F.lit(1)).alias("n_deliveries"),
                   F.count_distinct("txn_id").alias("n_txn")))
    bands = raw.sparkSession.createDataFrame([(b,) for b in LATENESS_BANDS], "band string")
    return bands.join(F.broadcast(counts), "band", "left").select(
        "band", F.coalesce("n_deliveries", F.lit(0)).cast("bigint").alias("n_deliveries"),
        F.coalesce("n_txn", F.lit(0)).cast("bigint").alias("n_txn"))


def repeated_deliveries(raw: DataFrame) -> DataFrame:
    """Transactions delivered more than once, with counts and the arrival span."""
    g = raw.groupBy("txn_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_deliveries"),
        F.count_distinct("received_at").cast("bigint").alias("n_distinct_arrivals"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    return g.where(F.col("n_deliveries") > 1)


def sender_velocity(staged: DataFrame, window_hours: int = 24, min_txn: int = 10) -> DataFrame:
    """Sender-hours whose trailing ``window_hours`` hold at least ``min_txn`` payments.

    Payments without a sender id belong to nobody and are left out.

    Payments are first counted per sender and hour (pre-aggregated per map
    task), then a range window over each sender's hourly rows adds up the
    trailing hours. A sender has at most one row per hour of the span, so
    even the busiest sender's window stays small.
    """
    hourly = (staged.where(in_span(F.col("transaction_hour")) & (F.col("sender_id") != ""))
              .groupBy("sender_id", "transaction_hour")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"),
                   F.count_if(F.col("is_fraud") == 1).alias("nf")))
    trailing = (Window.partitionBy("sender_id").orderBy("transaction_hour")
                .rangeBetween(-(window_hours - 1), 0))
    rolled = hourly.select(
        "sender_id", "transaction_hour",
        F.sum("n").over(trailing).cast("bigint").alias("n_txn_window"),
        F.sum("amt").over(trailing).cast(MONEY_SUM).alias("amount_window"),
        F.sum("nf").over(trailing).cast("bigint").alias("n_fraud_window"))
    return rolled.where(F.col("n_txn_window") >= min_txn)


def account_drains(mart: DataFrame) -> DataFrame:
    """Transfers and cash-outs that empty the sender's account, by type.

    A drain moves the whole opening balance (amount equals the balance
    before) and leaves zero; an unknown balance is not a drain. Per type:
    payments, drains, frauds among drains and among the rest, and the drain
    fraud rate.
    """
    drain = F.coalesce((F.col("amount") == F.col("sender_balance_before"))
                       & (F.col("sender_balance_after") == 0)
                       & (F.col("sender_balance_before") > 0), F.lit(False))
    fraud = F.col("is_fraud") == 1
    g = (mart.where(F.col("transaction_type").isin("TRANSFER", "CASH_OUT"))
         .groupBy("transaction_type")
         .agg(F.count(F.lit(1)).cast("bigint").alias("n_txn"),
              F.count_if(drain).cast("bigint").alias("n_drain"),
              F.count_if(drain & fraud).cast("bigint").alias("n_drain_fraud"),
              F.count_if(~drain & fraud).cast("bigint").alias("n_other_fraud")))
    return g.withColumn("drain_fraud_rate",
                        F.try_divide(F.col("n_drain_fraud").cast("double"),
                                     F.col("n_drain").cast("double")))
