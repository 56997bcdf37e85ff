"""Approximate summaries checked against exact answers within their stated bounds."""

import math

from pyspark.sql import functions as F

from ledgerlens.operators import sketches
from ledgerlens.plans import equivalent_sql as sql
from ledgerlens.plans import jobs
from tests.helpers import duckdb_frame


def test_percentiles_within_rank_error(spark, sf001):
    got = {r.transaction_type: r for r in jobs.approx_amount_percentiles_by_type(spark, sf001).collect()}
    staged = duckdb_frame(sf001, sql.STAGED_PAYMENTS)
    staged = staged[staged.transaction_type.notna()]
    assert set(got) == set(staged.transaction_type.unique())
    for t, group in staged.groupby("transaction_type"):
        amounts = sorted(float(a) for a in group.amount)
        n = len(amounts)
        r = got[t]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert positions, (t, q, v)
            assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_distinct_senders_within_five_percent(spark, sf001):
    got = {r.day: r for r in jobs.approx_distinct_senders_by_day(spark, sf001).collect()}
    exact = duckdb_frame(sf001, f"""
        select (floor((transaction_hour - 1) / 24) + 1)::int as day, count(*) as n,
               count(distinct sender_id) as d
        from ({sql.STAGED_PAYMENTS}) s
        where transaction_hour between 1 and 744 and sender_id is not null group by 1""")
    assert set(got) == set(exact.day)
    for row in exact.itertuples():
        assert got[row.day].n_txn == row.n
        assert abs(got[row.day].approx_senders - row.d) <= 0.05 * row.d


def _check_heavy(got, values):
    n = len(values)
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_heavy_receivers_bounds(spark, sf001):
    got = {r.receiver_id: r.approx_count for r in jobs.approx_heavy_receivers(spark, sf001).collect()}
    staged = duckdb_frame(sf001, sql.STAGED_PAYMENTS)
    _check_heavy(got, [v for v in staged.receiver_id if v is not None])


def test_heavy_receivers_with_tiny_summaries(spark):
    # Made-up receivers: a few heavy ones among many light ones, spread over partitions.
    values = (["HOT1"] * 900 + ["HOT2"] * 300 + ["WARM"] * 120
              + [f"R{i}" for i in range(20000)])
    df = spark.createDataFrame([(v,) for v in values], "receiver_id string").repartition(7)
    got = {r.receiver_id: r.approx_count
           for r in sketches.heavy_receivers(df, counters=2000).collect()}
    _check_heavy(got, values)
    assert df.where(F.col("receiver_id") == "HOT1").count() == 900
