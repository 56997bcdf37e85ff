"""Options of database reads; no database is opened."""

from unittest.mock import MagicMock

import pytest

from ledgerlens.sources.jdbc import read_table


def test_subquery_is_read_in_ranges():
    spark = MagicMock()
    reader = spark.read.format.return_value
    reader.option.return_value = reader
    query = "(SELECT txn_id, amount FROM mart) AS part"
    read_table(spark, "jdbc:x", query, partition_column="txn_id", bounds=(1, 900), partitions=9)
    assert dict(call.args for call in reader.option.call_args_list) == {
        "url": "jdbc:x", "dbtable": query, "partitionColumn": "txn_id", "lowerBound": "1",
        "upperBound": "900", "numPartitions": 9}
    with pytest.raises(ValueError):
        read_table(spark, "jdbc:x", query, partitions=9)
