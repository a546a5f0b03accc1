"""Whole-table properties on the given data."""

from pyspark.sql import functions as F

from chainlake.lake import Lake
from chainlake.plans import transfers as T


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_pass_ledger_equals_union(spark, mid_dir):
    lake = Lake(spark, mid_dir)
    union = T.fact_transfers(lake.native_transfers, lake.token_transfers)
    assert _same(T.all_transfers(lake.trf).select(*union.columns), union)


def test_new_addresses_against_brute_force(spark, mid_dir):
    from chainlake import jobs

    lake = Lake(spark, mid_dir)
    seen = (
        lake.fact_transactions.select(F.col("fee_payer").alias("a"), "block_timestamp")
        .unionByName(lake.fact_transfers.select(F.col("sender").alias("a"), "block_timestamp"))
        .unionByName(lake.fact_transfers.select(F.col("receiver").alias("a"), "block_timestamp"))
        .where("a is not null")
        .select("a", F.to_date("block_timestamp").alias("d"))
        .toPandas()
    )
    first = seen.groupby("a")["d"].min()
    want_new = first.value_counts().to_dict()
    want_active = seen.drop_duplicates().groupby("d").size().to_dict()
    got = {r.block_date: (r.new_addresses, r.active_addresses) for r in jobs.new_addresses_daily(spark, mid_dir).collect()}
    assert got == {d: (n, want_active[d]) for d, n in want_new.items()}


def test_fee_quantiles_within_rank_tolerance(spark, mid_dir):
    import math

    from chainlake import jobs

    fees = Lake(spark, mid_dir).fact_transactions.where("fee > 0").select(
        F.to_date("block_timestamp").alias("d"), "fee").toPandas()
    for r in jobs.fee_quantiles_daily(spark, mid_dir).collect():
        day = sorted(fees[fees.d == r.block_date].fee)
        n = len(day)
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.fee_p50), (0.99, r.fee_p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(day) if x == v]
            assert any(abs(k - target) <= tol for k in ranks)


def test_approx_distinct_within_five_percent(spark, mid_dir):
    from chainlake import jobs

    lake = Lake(spark, mid_dir)
    exact = {
        r.d: r.n
        for r in lake.fact_transactions.groupBy(F.to_date("block_timestamp").alias("d"))
        .agg(F.count_distinct("fee_payer").alias("n")).collect()
    }
    for r in jobs.approx_fee_payers_daily(spark, mid_dir).collect():
        assert abs(r.fee_payers - exact[r.block_date]) <= 0.05 * exact[r.block_date]
