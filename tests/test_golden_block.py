import datetime as dt
from decimal import Decimal

from chainlake.lake import Lake
from chainlake.sources.feed import FEED_SCHEMA
from golden import golden_line


def _lake(spark, lines):
    rows = [(line, 0, f"feed/blocks/mainnet/0_1/{i}.json", dt.datetime(2024, 9, 5, 0, 0, i)) for i, line in enumerate(lines)]
    return Lake(spark, "/unused", feed=spark.createDataFrame(rows, FEED_SCHEMA))


def test_block_header(spark):
    lake = _lake(spark, [golden_line()])
    (b,) = lake.fact_blocks.collect()
    assert b.block_id == 100 and b.network == "mainnet" and b.tx_count == 3
    assert b.block_timestamp == dt.datetime(2024, 9, 4, 16, 0)
    assert b.rounds == ["201", "202"]
    assert b.block_reward == Decimal(23000000) and b.puzzle_reward == Decimal(9000000)
    assert b.cumulative_weight == Decimal(18446744073709551615)


def test_batches_and_solutions(spark):
    lake = _lake(spark, [golden_line()])
    batches = sorted((r.round, r.batch_id, r.author) for r in lake.round_batches.collect())
    assert batches == [("201", "b1", "v1"), ("202", "b2", "v2")]
    sols = {r.solution_id: r for r in lake.solutions.collect()}
    assert sols["s1"].reward_raw == Decimal("2999997.000000")
    assert sols["s2"].reward_raw == Decimal("6000003.000000")
    assert sols["s1"].reward == Decimal("2.999997")


def test_transactions_fees_and_calls(spark):
    lake = _lake(spark, [golden_line()])
    tx = {r.tx_id: r for r in lake.fact_transactions.collect()}
    assert (tx["t1"].tx_succeeded, tx["t1"].transition_count, tx["t1"].fee, tx["t1"].fee_payer) == (
        True, 1, Decimal("0.034000"), "a1")
    assert (tx["t2"].tx_succeeded, tx["t2"].transition_count, tx["t2"].fee, tx["t2"].fee_payer) == (
        False, 1, Decimal("0.006000"), None)
    assert (tx["t3"].tx_succeeded, tx["t3"].transition_count, tx["t3"].fee, tx["t3"].fee_payer) == (
        True, 0, Decimal("0.000000"), None)
    calls = {r.transition_id: r for r in lake.transitions.collect()}
    assert calls["x1"].succeeded is True and calls["x1"]["index"] == 0
    assert calls["x2"].succeeded is False and calls["x2"]["index"] == 0
    (dep,) = lake.deployments.collect()
    assert (dep.program_id, dep.edition) == ("demo.aleo", 0)


def test_native_transfers(spark):
    lake = _lake(spark, [golden_line()])
    t = {r.transition_id: r for r in lake.native_transfers.collect()}
    assert (t["x1"].sender, t["x1"].receiver, t["x1"].amount, t["x1"].tx_succeeded) == ("a1", "a2", Decimal("2.5"), True)
    assert (t["x2"].sender, t["x2"].receiver, t["x2"].amount, t["x2"].tx_succeeded) == (None, "a3", Decimal("1"), False)
