"""From deliveries to staged payments.

``dedupe_payments`` keeps one delivery per transaction id, ``stage_payments``
keeps the valid ones with business names and cents, and ``rejected_payments``
lists the ones staging drops, with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions.money import to_cents


def earliest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``.

    Rows equal in key and ``order_col`` must be copies, so the pick is unique.
    A ``row_number() = 1`` filter lets Spark cut each group to one row inside
    every map task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return (df.withColumn("_pick", F.row_number().over(w))
              .where(F.col("_pick") == 1)
              .drop("_pick"))


def dedupe_payments(raw: DataFrame) -> DataFrame:
    """One row per ``txn_id``: its earliest delivery, all columns as stored."""
    return earliest_per_key(raw, ["txn_id"], "received_at")


def drop_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of ``candidates`` whose txn_id is not in ``seen``.

    Only the part of ``seen`` inside the candidates' id range is read: ids
    grow with time, so the range spans the lateness of the batch rather than
    the whole history, and the filter prunes Parquet row groups (each batch
    is stored sorted by id).
    """
    lo, hi = candidates.agg(F.min("txn_id"), F.max("txn_id")).first()
    if lo is None:
        return candidates
    window = seen.where(F.col("txn_id").between(lo, hi)).select("txn_id")
    return candidates.join(window, "txn_id", "left_anti")


def valid_amount(amount: Column) -> Column:
    """The staging test on the raw double: present, not NaN and above 0."""
    return amount.isNotNull() & ~F.isnan(amount) & (amount > 0)


def stage_payments(payments: DataFrame, key_columns: tuple[str, ...] = ("txn_id",)) -> DataFrame:
    """The staging table: valid payments renamed, money rounded to cents.

    The amount test runs on the raw double before rounding, so 0.004 stays
    and becomes 0.00. Key columns lead the output unchanged. The five money
    columns are rounded through one array transform, so the rounding code is
    generated once rather than once per column.
    """
    money = [c for c in config.STAGING_NAMES if c in config.RAW_MONEY_COLUMNS]
    cents = F.transform(F.array(*[F.col(c) for c in money]), to_cents)
    valid = payments.where(valid_amount(F.col("amount")))
    rounded = valid.select(*key_columns, *[c for c in config.STAGING_NAMES
                                          if c not in config.RAW_MONEY_COLUMNS],
                           cents.alias("_cents"))
    cols = [F.col(k) for k in key_columns]
    for raw_name, stg_name in config.STAGING_NAMES.items():
        if raw_name in config.RAW_MONEY_COLUMNS:
            cols.append(F.col("_cents")[money.index(raw_name)].alias(stg_name))
        else:
            cols.append(F.col(raw_name).alias(stg_name))
    return rounded.select(*cols)


def rejected_payments(payments: DataFrame) -> DataFrame:
    """Payments staging drops, with why: null, NaN, zero or negative amount."""
    amount = F.col("amount")
    reason = (F.when(amount.isNull(), F.lit("null_amount"))
               .when(F.isnan(amount), F.lit("nan_amount"))
               .when(amount == 0, F.lit("zero_amount"))
               .when(amount < 0, F.lit("negative_amount")))
    return payments.where(~valid_amount(amount)).select("txn_id", "amount", reason.alias("reason"))


def first_n_payments(payments: DataFrame, n: int = 100000) -> DataFrame:
    """The ``n`` payments with the smallest ``txn_id``.

    A plain ordered limit would send up to ``n`` rows from every partition to
    one task. So one pass over the ids finds a bound that surely has ``n``
    payments at or below it; Spark pushes it below the deduplication into the
    scan, and only the rows under it are sorted.
    """
    shares = [2.0 ** -k for k in range(11, 0, -1)]
    total, highest, bounds = payments.agg(
        F.count("*"), F.max("txn_id"), F.percentile_approx("txn_id", shares, 10000)).first()
    # An approximate quantile is off by one row in 10,000 at most, and by the rounding of a double.
    bound = next((b + (abs(b) >> 50) for share, b in zip(shares, bounds or ())
                  if (share - 3e-4) * total >= n), highest)
    return payments.where(F.col("txn_id") <= F.lit(bound)).orderBy("txn_id").limit(max(n, 0))


def unify_sources(feed: DataFrame, exports: DataFrame) -> DataFrame:
    """One row for each payment of the delivery feed or the export files.

    ``feed`` is keyed by ``txn_id``, ``exports`` by ``file_name`` and ``line_no``.
    Export lines that agree in all raw columns are one payment; if a payment of the
    feed agrees with them too, they are that payment. Payments of the feed stay
    apart. NaN and null count as the same missing value and become null.
    """
    def without_nan(df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.nanvl(c, F.lit(None)) for c in config.RAW_MONEY_COLUMNS})

    columns = list(config.RAW_COLUMNS)
    lines = (without_nan(exports).groupBy(*columns)
             .agg(F.count("*").alias("n_export_lines"),
                  F.min(F.struct("file_name", "line_no")).alias("first")))
    f, e = without_nan(feed).select("txn_id", *columns).alias("f"), lines.alias("e")
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"e.{c}")) for c in columns]
    line = F.concat("e.first.file_name", F.lit("#"), F.col("e.first.line_no").cast("string"))
    return f.join(e, same, "full").select(
        F.coalesce(F.col("f.txn_id").cast("string"), line).alias("payment_ref"),
        F.coalesce("e.n_export_lines", F.lit(0)).cast("bigint").alias("n_export_lines"),
        *[F.coalesce(f"f.{c}", f"e.{c}").alias(c) for c in columns])
