import datetime as dt
import json

from chainlake.lake import Lake
from chainlake.plans import ingest as G
from chainlake.sources.feed import FEED_SCHEMA
from golden import block_line

T0 = dt.datetime(2024, 9, 5, 0, 0)


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_usable_lines(spark):
    # Made-up feed lines: failed fetches, a JSON-null error, broken JSON and a non-object.
    lines = [
        block_line(1, 1725465600),
        json.dumps({"data": {"error": {"code": 500}}, "block_number": 2}),
        json.dumps({"data": {"error": None, "header": {"metadata": {"height": 3}}}}),
        '{"data": {"header": ',
        json.dumps({"data": 5}),
        json.dumps({"data": {"header": {"metadata": {"network": 0}}}}),
        block_line(1, 1725465600),
    ]
    feed = _feed(spark, [(line, 0, "feed/blocks/mainnet/0_1/a.json", T0) for line in lines])
    rows = G.ingest_raw_blocks(feed).collect()
    heights = sorted((r.block_number is None, r.block_number) for r in rows)
    assert heights == [(False, 1), (False, 1), (True, None)]
    ledger = {r.block_number: r for r in G.landed_heights(G.parse_feed(feed)).collect()}
    assert set(ledger) == {1, None}


def test_latest_arrival_wins(spark):
    early = block_line(7, 1725465600)
    late = block_line(7, 1725465600, txs=[{"index": 0, "status": "accepted", "type": "execute",
                                            "transaction": {"id": "t7"}}])
    feed = _feed(spark, [
        (late, 0, "feed/blocks/mainnet/0_1/b.json", T0 + dt.timedelta(days=1)),
        (early, 0, "feed/blocks/mainnet/0_1/a.json", T0),
    ])
    (b,) = Lake(spark, "/unused", feed=feed).blocks.collect()
    assert b.tx_count == 1


def test_recent_lines_lookback(spark):
    feed = _feed(spark, [
        (block_line(1, 1725465600), 0, "f/a/b/0_1/x.json", T0),
        (block_line(2, 1725465600), 0, "f/a/b/0_1/y.json", T0 + dt.timedelta(days=5)),
    ])
    got = [r.block_number for r in G.ingest_recent_blocks(feed, T0 + dt.timedelta(days=6), -3).collect()]
    assert got == [2]


def test_rewards_in_either_order_and_genesis(spark):
    swapped = block_line(0, 1725462000, extra={"ratifications": [
        {"type": "genesis"}, {"type": "puzzle_reward", "amount": 5}, {"type": "block_reward", "amount": 9}]})
    third = block_line(4, 1725462000, extra={"ratifications": [
        {"type": "puzzle_reward", "amount": 5}, {"type": "block_reward", "amount": 9}]})
    feed = _feed(spark, [(swapped, 0, "f/a/b/0_1/x.json", T0), (third, 0, "f/a/b/0_1/x.json", T0)])
    lake = Lake(spark, "/unused", feed=feed)
    blocks = {r.block_id: r for r in lake.blocks.collect()}
    assert blocks[0].puzzle_reward == 5 and blocks[0].block_reward is None
    assert blocks[4].puzzle_reward == 5 and blocks[4].block_reward == 9
    fact = {r.block_id: r for r in lake.fact_blocks.collect()}
    assert fact[0].puzzle_reward == 0 and fact[0].block_reward == 0
