"""Model input: integer codes for category columns and the 13-feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config

# Value given to a feature the model cannot read: a missing number, a
# missing category or a category value not seen when the codes were fitted.
MISSING_FEATURE = -1.0


def category_codes(mart: DataFrame, columns=config.CATEGORY_COLUMNS) -> DataFrame:
    """Codes 0, 1, 2, ... per column for its distinct non-null values in code-point order.

    One scan: each row contributes its (column, value) pairs, which are
    de-duplicated map-side before a small shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in columns])
    values = (mart.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").count().drop("count"))
    w = Window.partitionBy("column_name").orderBy("value")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("bigint"))


def encode_features(mart: DataFrame, codes: DataFrame, unseen_code: bool = False,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """txn_id, the columns to ``keep``, the 13 features as doubles in model order, and is_fraud.

    Each category value takes its code; a null value has none. With
    ``unseen_code``, a value missing from the codes gets the next code after
    the known ones (the count of known values) instead of null, so scoring
    new data never silently loses a row.
    """
    out = mart
    for c in config.CATEGORY_COLUMNS:
        own = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("code").alias(f"{c}_encoded"))
        out = out.join(own, c, "left")
        if unseen_code:
            unseen = F.col(c).isNotNull() & F.col(f"{c}_encoded").isNull()
            out = out.withColumn(f"{c}_encoded", F.when(unseen, F.lit(own.count()).cast("bigint"))
                                 .otherwise(F.col(f"{c}_encoded")))
    return out.select(
        "txn_id", *keep, *[F.col(f).cast("double").alias(f) for f in config.FEATURE_COLUMNS],
        F.col("is_fraud"))


def model_inputs(features: DataFrame) -> DataFrame:
    """Features as the model reads them: every missing value replaced by -1."""
    return features.select(
        *[c for c in features.columns if c not in config.FEATURE_COLUMNS],
        *[F.coalesce(F.col(f), F.lit(MISSING_FEATURE)).alias(f) for f in config.FEATURE_COLUMNS])
