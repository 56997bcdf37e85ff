"""Readers for the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Readers return lazy DataFrames, so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment deliveries as received: one row per delivery."""
    return read_table(spark, data_dir, "raw_payments")


def label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later fraud decisions on payments."""
    return read_table(spark, data_dir, "fraud_label_updates")


def payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted transaction types (a fixed, five-row table)."""
    return read_table(spark, data_dir, "payment_types")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV export files as text, one row per physical line."""
    return read_table(spark, data_dir, "payment_csv_lines")
