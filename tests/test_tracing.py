"""Fund traces, address profiles, program editions, swap candles and block revisions against plain recounts of made-up rows."""

import datetime as dt
import json
import random
from decimal import Decimal

from chainlake.plans import blocks as B
from chainlake.plans import defi as D
from chainlake.plans import ingest as G
from chainlake.plans import programs as P
from chainlake.plans import tracing as C
from chainlake.sources.feed import FEED_SCHEMA

NOON = dt.datetime(2024, 9, 4, 12)
TRANSFERS = "block_timestamp timestamp, tx_succeeded boolean, is_native boolean, sender string, receiver string, amount decimal(38,6)"
LABELS = "address string, label_type string, address_name string"


def hours(n):
    return None if n is None else NOON + dt.timedelta(hours=n)


def test_funds_move_on_only_after_they_arrive(spark):
    draw = random.Random(8)
    people = [f"p{i}" for i in range(25)]
    moves = [(draw.randint(0, 60), True, True, draw.choice(people), draw.choice(people), Decimal(1)) for _ in range(70)]
    moves += [(10, True, True, "cex", "A", Decimal(1)), (9, True, True, "A", "B", Decimal(1)), (11, True, True, "A", "C", Decimal(1))]
    moves += [(i, True, True, f"c{i}", f"c{i + 1}", Decimal(1)) for i in range(12)] + [(0, True, True, "C", "cex", Decimal(1))]
    unusable = [(1, False, True, "p0", "x", Decimal(1)), (1, True, False, "p0", "x", Decimal(1)), (1, True, True, "p0", "x", None),
                (1, True, True, "p0", "x", Decimal(0)), (None, True, True, "p0", "x", Decimal(1)), (1, True, True, "p0", None, Decimal(1))]
    rows = [(hours(at), *rest) for at, *rest in moves + moves[:9] + unusable]
    exchanges = {"cex", "p0", "c0"}
    labels = [(e, "cex", e) for e in exchanges] + [("p1", "dex", "p1"), ("cex", "cex", "again")]
    # All pairs of an address and a time at which a chain of a given length can end there.
    ends, expected = {(e, -1) for e in exchanges}, {}
    for hop in range(1, 90):
        ends = {(to, at) for who, since in ends for at, _, _, sender, to, _ in moves if sender == who and at >= since}
        for who, at in ends:
            first, soonest = expected.get(who, (hop, at))
            expected[who] = (first, min(soonest, at))
    expected = {who: (n, hours(at)) for who, (n, at) in expected.items() if who not in exchanges}
    found = C.exchange_fund_trace(spark.createDataFrame(rows, TRANSFERS), spark.createDataFrame(labels, LABELS), spread=3)
    assert {r.address: (r.hops, r.reached_at) for r in found.collect()} == expected
    assert expected["A"] == (1, hours(10)) and expected["C"] == (2, hours(11)) and "B" not in expected and expected["c12"][0] == 12


def test_profiles_equal_a_recount(spark):
    draw = random.Random(3)
    who = lambda: draw.choice(["a", "b", "c", None])
    paid = [(hours(draw.randint(0, 99)), f"t{draw.randint(0, 30)}", who(), Decimal(draw.randint(0, 9))) for _ in range(60)]
    moved = [(hours(draw.randint(0, 99)), draw.random() < 0.8, True, who(), who(), Decimal(1)) for _ in range(60)]
    solved = [(hours(i), "d" if i else None, Decimal(i)) for i in range(4)]
    batches = [(hours(200), "a"), (None, "e")]
    profiles = C.address_profiles(
        spark.createDataFrame(paid, "block_timestamp timestamp, tx_id string, fee_payer string, fee decimal(38,6)"),
        spark.createDataFrame(moved, TRANSFERS),
        spark.createDataFrame(solved, "block_timestamp timestamp, address string, reward decimal(38,12)"),
        spark.createDataFrame(batches, "block_timestamp timestamp, author string"),
        spark.createDataFrame([("a", "x", "zed"), ("a", "x", "ann"), ("nobody", "x", "n")], LABELS),
    )
    moved = [m for m in moved if m[1]]
    expected = []
    for name in "abcde":
        fees, sent = [p for p in paid if p[2] == name], [m for m in moved if m[3] == name]
        got, mined, made = [m for m in moved if m[4] == name], [s for s in solved if s[1] == name], [b for b in batches if b[1] == name]
        times = [row[0] for part in (fees, sent, got, mined, made) for row in part if row[0]]
        others = {m[4] for m in sent} | {m[3] for m in got}
        expected.append((name, "ann" if name == "a" else None, min(times, default=None), max(times, default=None), len({p[1] for p in fees}),
                         sum(p[3] for p in fees), len(sent), len(got), len(others - {None, name}), len(mined), sum(s[2] for s in mined), len(made)))
    assert sorted(map(tuple, profiles.collect())) == expected


def test_calls_count_for_the_edition_in_force(spark):
    deployed = [(10, "p", 0), (20, "p", 1), (25, "p", 1), (20, "p", None), (40, "p", 2), (5, "idle", 0), (1, None, 0)]
    calls = [("p", block, block % 3 > 0) for block in range(50)] + [("p", 21, None), ("other", 21, True), (None, 21, True)]
    found = P.program_upgrade_impact(
        spark.createDataFrame(deployed, "deployment_block_id long, program_id string, edition long"),
        spark.createDataFrame(calls, "program_id string, block_id long, succeeded boolean"),
    )
    failed = lambda low, high: sum(block % 3 == 0 for block in range(low, high))
    first, second, third = failed(11, 21) / 10, failed(21, 41) / 21, failed(41, 50) / 9
    assert {(r.program_id, r.edition): tuple(r)[2:] for r in found.collect()} == {
        ("idle", 0): (5, None, 0, 0, None, None),
        ("p", 0): (10, 20, 10, failed(11, 21), first, None),
        ("p", None): (20, 20, 0, 0, None, None),
        ("p", 1): (20, 40, 21, failed(21, 41), second, None),
        ("p", 2): (40, None, 9, failed(41, 50), third, third - second),
    }


def test_candles_do_not_depend_on_the_side(spark):
    # Block, transaction, sold and bought token with amounts; "b" in "a" costs 2, 5, 1 and 4.
    rows = [(1, "t2", "a", "b", 1.0, 2.0), (1, "t1", "b", "a", 10.0, 2.0), (2, "t3", "a", "b", 3.0, 3.0), (3, "t4", "b", "a", 4.0, 1.0),
            (3, "t5", "a", "a", 1.0, 9.0), (3, "t6", "a", "b", 0.0, 9.0), (3, "t7", "a", None, 1.0, 9.0), (3, "t8", "a", "b", 1.0, None)]
    schema = "block_id long, tx_id string, from_id string, to_id string, from_amount double, to_amount double, block_timestamp timestamp, succeeded boolean, swapper string"
    turned = [(block, tx, to, sold, bought, amount) for block, tx, sold, to, amount, bought in rows]
    places = [(1, "t2", 0), (1, "t1", 7), (1, "t1", 4), (2, "t3", 0), (3, "t4", 0)]
    for swaps in (rows, turned):
        swaps = spark.createDataFrame([(*row, NOON + dt.timedelta(minutes=row[0]), True, None) for row in swaps], schema)
        (candle,) = D.swap_candles_hourly(swaps, spark.createDataFrame(places, "block_id long, tx_id string, index long")).collect()
        assert tuple(candle) == (NOON, "a", "b", 2.0, 5.0, 1.0, 4.0, 7.0, 19.0, 4)


def test_only_changed_arrivals_are_revisions(spark):
    def line(height, name, *ids, network=0, turned=False):
        block = {"block_hash": name, "header": {"metadata": {"height": height, "network": network}}, "transactions": [{"transaction": {"id": i}} for i in ids]}
        return json.dumps({"data": dict(reversed(block.items())) if turned else block})

    lines = [(line(1, "h", "x", "y"), 0), (line(1, "h", "x", "y", turned=True), 1), (line(1, "h", "y", None, "z", "z"), 2),
             (line(1, "g", "y", "z"), 3), (line(1, "g", "y", "z"), 3), (line(1, "h", "x", "y"), 4),
             (line(2, "only"), 0), (line(2, "other", network=None), 1), (line(3, "a", network=None), 0), (line(3, "b", network=None), 1)]
    feed = spark.createDataFrame([(text, 0, f"f{at}", hours(at)) for text, at in lines], FEED_SCHEMA)
    found = sorted(map(tuple, B.block_revisions(G.parse_feed(feed)).collect()), key=str)
    assert found == [
        (0, 1, 1, hours(2), "f2", False, 1, 1), (0, 1, 2, hours(3), "f3", True, 0, 0), (0, 1, 3, hours(4), "f4", True, 1, 1),
        (None, 3, 1, hours(1), "f1", True, 0, 0),
    ]
