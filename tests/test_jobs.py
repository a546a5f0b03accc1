"""Persisting jobs: layout round trip, ingest planning, audit history and check suites."""

from pyspark.sql import functions as F

from chainlake import jobs
from chainlake.lake import Lake
from chainlake.plans import ingest as G


def test_clustered_write_reads_back_the_same_multiset(spark, mid_dir):
    back = jobs.write_clustered_facts(spark, mid_dir)
    src = Lake(spark, mid_dir).fact_transfers.select(
        F.to_date("block_timestamp").alias("block_date"), "block_id", "tx_id", "transition_id", "transfer_type", "amount"
    )
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_realtime_run_on_empty_ledger_equals_manifest_of_recent_lines(spark, mid_dir):
    lake = Lake(spark, mid_dir)
    head = 300  # above the highest landed height, so the manifest is never empty
    got = jobs.realtime_ingest_run(spark, mid_dir, head=head, limit=50)
    recent = G.landed_heights(G.parse_feed(G.recent_lines(lake.feed, lake.as_of, 3)))
    want = G.backfill_manifest(G.expected_heights(spark, head), recent, 50)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    rows = got.collect()
    assert len(rows) == 50 and all(r.request_path == "{Service}/block/" + str(r.block_number) for r in rows)
    assert all(r.partition_key == int(round(r.block_number / 10000.0 + 1e-9)) * 10000 for r in rows)


def test_audit_history_has_one_row_per_run(spark, small_dir):
    hist = jobs.completeness_history(spark, small_dir, n=3).orderBy("test_timestamp").collect()
    assert len(hist) == 3
    assert [r.test_timestamp for r in hist] == sorted(r.test_timestamp for r in hist)


def test_check_suite_reports_every_check_and_totals(spark, small_dir):
    rows = jobs.check_suite(spark, small_dir).collect()
    assert rows[-1].check_name == "TOTAL"
    assert all(r.status in ("pass", "warn", "fail") for r in rows[:-1])
    assert len({r.check_name for r in rows}) == len(rows)


def test_shared_refresh_counts_equal_full_tables(spark, small_dir):
    for r in jobs.non_core_refresh(spark, small_dir).collect():
        assert r.row_count == getattr(jobs, r.table_name)(spark, small_dir).count(), r.table_name
