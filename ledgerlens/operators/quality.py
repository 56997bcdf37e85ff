"""Data tests: not-null and accepted-values checks, and the standard suite.

All checks on one table run as a single aggregation pass over it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import config


@dataclass(frozen=True)
class DataTest:
    table_name: str
    column_name: str
    rule: str  # "not_null" or "accepted_values"
    values: tuple = ()


# The ten standard tests on staging, features and mart.
STANDARD_TESTS = (
    DataTest("stg_transactions", "sender_id", "not_null"),
    DataTest("stg_transactions", "amount", "not_null"),
    DataTest("stg_transactions", "transaction_type", "not_null"),
    DataTest("stg_transactions", "transaction_type", "accepted_values", config.ACCEPTED_TYPES),
    DataTest("stg_transactions", "is_fraud", "not_null"),
    DataTest("stg_transactions", "is_fraud", "accepted_values", config.ACCEPTED_LABELS),
    DataTest("int_transaction_features", "sender_id", "not_null"),
    DataTest("int_transaction_features", "amount", "not_null"),
    DataTest("mart_transactions", "sender_id", "not_null"),
    DataTest("mart_transactions", "amount", "not_null"),
)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The failing rows of a not-null test."""
    return df.where(F.col(column).isNull())


def unaccepted(column: Column, values) -> Column:
    return column.isNotNull() & ~column.isin(list(values))


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Each distinct non-null value outside ``values``, with its row count."""
    c = F.col(column)
    return (df.where(unaccepted(c, values))
              .groupBy(c.alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))


def _failures(test: DataTest) -> Column:
    c = F.col(test.column_name)
    if test.rule == "not_null":
        return F.count_if(c.isNull())
    if test.rule == "accepted_values":
        return F.count_distinct(F.when(unaccepted(c, test.values), c))
    raise ValueError(f"unknown rule {test.rule!r}")


def run_data_tests(tables: dict[str, DataFrame], tests=STANDARD_TESTS) -> DataFrame:
    """One row per test: table, column, rule, failures and passed.

    Counts failing rows for not-null tests and distinct failing values for
    accepted-values tests; null passes an accepted-values test.
    """
    results = None
    for table_name in dict.fromkeys(t.table_name for t in tests):
        table_tests = [t for t in tests if t.table_name == table_name]
        rows = [F.struct(F.lit(t.table_name).alias("table_name"),
                         F.lit(t.column_name).alias("column_name"),
                         F.lit(t.rule).alias("rule"),
                         _failures(t).cast("bigint").alias("failures"))
                for t in table_tests]
        part = (tables[table_name].agg(F.array(*rows).alias("r"))
                .select(F.inline("r")))
        results = part if results is None else results.unionByName(part)
    return results.withColumn("passed", F.col("failures") == 0)
