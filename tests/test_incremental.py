"""Incremental refresh and profile merges equal a full rebuild."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from ledgerlens.plans import equivalent_sql as sql
from ledgerlens.plans import jobs
from ledgerlens.plans.incremental import IncrementalMart
from ledgerlens.plans.stored_profiles import StoredProfiles
from ledgerlens.plans.warehouse import PaymentWarehouse
from tests.helpers import assert_same_rows, duckdb_frame


def test_refresh_equals_full_build(spark, sf001):
    assert_same_rows(jobs.refresh_mart_incremental(spark, sf001), duckdb_frame(sf001, sql.MART))


def test_refresh_at_other_boundaries_and_rerun(spark, odd_dir, tmp_path_factory):
    raw = PaymentWarehouse(spark, odd_dir).raw
    root = str(tmp_path_factory.mktemp("inc"))
    state = IncrementalMart(spark, raw, root)
    for day in (3, 4, 10, 20):
        state.refresh(until=datetime(2026, 3, day, 12, tzinfo=timezone.utc))
    final = state.refresh()
    again = IncrementalMart(spark, raw, root).refresh()
    expected = duckdb_frame(odd_dir, sql.MART)
    assert_same_rows(final, expected)
    assert_same_rows(again, expected)


def test_merge_equals_full_profiles(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same_rows(jobs.merge_customer_aggregates(spark, d), duckdb_frame(d, sql.PROFILES))


def test_stop_before_commit_then_resume(spark, odd_dir, tmp_path_factory):
    raw = PaymentWarehouse(spark, odd_dir).raw
    root = str(tmp_path_factory.mktemp("crash"))
    state = IncrementalMart(spark, raw, root)
    state.refresh(until=datetime(2026, 3, 10, tzinfo=timezone.utc))

    crashing = IncrementalMart(spark, raw, root)
    original = crashing.runs.write

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the run record")  # simulated failure

    crashing.runs.write = stop
    try:
        crashing.refresh(until=datetime(2026, 3, 20, tzinfo=timezone.utc))
    except RuntimeError:
        pass
    crashing.runs.write = original

    resumed = IncrementalMart(spark, raw, root)
    resumed.refresh(until=datetime(2026, 3, 20, tzinfo=timezone.utc))
    final = resumed.refresh()
    assert_same_rows(final, duckdb_frame(odd_dir, sql.MART))


def _paid(raw, sender, txn_id, received_at):
    """One made-up delivery: a copy of a real one with another id, sender and arrival."""
    return (raw.where("amount > 0").limit(1)
            .withColumn("txn_id", F.lit(txn_id).cast("bigint"))
            .withColumn("nameorig", F.lit(sender))
            .withColumn("received_at", F.lit(received_at).cast("timestamp")))


def test_one_new_payment_leaves_other_buckets_alone(spark, odd_dir, tmp_path_factory):
    raw = PaymentWarehouse(spark, odd_dir).raw
    root = str(tmp_path_factory.mktemp("touch"))
    before = IncrementalMart(spark, raw, root)
    sender = before.refresh().where("sender_id is not null").agg(F.min("sender_id")).first()[0]
    mart_folders = before.table.folders()
    profile_folders = before.profiles.table.folders()

    more = raw.unionByName(_paid(raw, sender, 10**15, datetime(2027, 1, 1, tzinfo=timezone.utc)))
    after = IncrementalMart(spark, more, root)
    updated = after.refresh()
    changed = after.table.buckets_with(spark.createDataFrame([(sender,)], "sender_id string"),
                                       "sender_id")
    assert len(mart_folders) > 2
    for old, new in ((mart_folders, after.table.folders()),
                     (profile_folders, after.profiles.table.folders())):
        assert {b for b in new if new[b] != old.get(b)} == changed
    full = PaymentWarehouse(spark, odd_dir, raw=more).mart
    assert_same_rows(updated, full.toPandas())


def test_equal_batches_write_equal_profiles(spark, odd_dir, tmp_path_factory):
    """Each batch writes one row per sender, however many payments came before."""
    wh = PaymentWarehouse(spark, odd_dir)
    profiles = StoredProfiles(spark, str(tmp_path_factory.mktemp("level")), wh.raw.schema)
    written = []
    for batch in range(4):
        profiles.add(wh.features, batch)
        written.append(spark.read.parquet(profiles.table.log.committed()[batch]).count())
    assert set(written) == {wh.profiles.count()}
    once, total = [p.agg(F.sum("total_transactions"), F.sum("total_spend")).first()
                   for p in (wh.profiles, profiles.read())]
    assert list(total) == [4 * v for v in once]
