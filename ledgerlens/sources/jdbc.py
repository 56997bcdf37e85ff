"""Writing the raw transactions table to an external relational database, and reading tables.

Spark's JDBC writer runs one connection per partition and sends inserts in
batches of ``batch_size`` rows. The database must be reachable from every
executor. Replacing a table through JDBC drops and recreates it, which is
not atomic: for all-or-nothing replacement write to a staging table name and
swap names with the database's own rename after the write succeeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens import config


def write_raw_transactions(df: DataFrame, url: str, table: str = "raw_transactions",
                           properties: dict[str, str] | None = None,
                           batch_size: int = 10000, partitions: int | None = None) -> None:
    """Replace ``table`` with the eleven raw columns of ``df``, written in batches."""
    out = df.select(*config.RAW_COLUMNS)
    if partitions:
        out = out.repartition(partitions)
    (out.write.format("jdbc").mode("overwrite")
        .option("url", url).option("dbtable", table)
        .option("batchsize", batch_size)
        .options(**(properties or {}))
        .save())


def read_table(spark, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, bounds: tuple | None = None,
               partitions: int | None = None) -> DataFrame:
    """Read a database table, or a subquery like ``(SELECT a, b FROM t) AS part``, through JDBC.

    With a numeric, date or timestamp ``partition_column``, its lower and upper
    ``bounds`` and a number of ``partitions``, as many tasks read a range each.
    Rows outside the bounds are read, too. Otherwise one task reads all rows.
    """
    ranges = (partition_column, bounds, partitions)
    if any(x is None for x in ranges) and any(x is not None for x in ranges):
        raise ValueError("partition_column, bounds and partitions go together")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                  .option("numPartitions", partitions))
    return reader.options(**(properties or {})).load()
