"""CSV export ingestion against its SQL statement, plus line-accounting laws."""

import pytest

from ledgerlens.plans import equivalent_sql as sql
from ledgerlens.plans import jobs
from tests.helpers import assert_same_rows, duckdb_frame

CASES = [
    ("ingest_payment_csv", sql.INGEST_PAYMENT_CSV),
    ("csv_quarantine_lines", sql.CSV_QUARANTINE_LINES),
    ("csv_file_validation", sql.CSV_FILE_VALIDATION),
    ("csv_ingest_profile", sql.CSV_INGEST_PROFILE),
    ("csv_to_mart_end_to_end", sql.CSV_TO_MART_END_TO_END),
]


@pytest.mark.parametrize("name,statement", CASES)
def test_matches_sql(spark, sf001, name, statement):
    got = getattr(jobs, name)(spark, sf001)
    assert_same_rows(got, duckdb_frame(sf001, statement))


def test_line_accounting(spark, sf001):
    rows = jobs.csv_file_validation(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.n_lines == 1 + r.n_blank + r.n_repeated_header + r.n_quarantined + r.n_loaded


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")
