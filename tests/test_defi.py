"""Swap and liquidity pairing on hand-built calls (made up for the tests)."""

import datetime as dt

from chainlake.lake import Lake
from chainlake.sources.feed import FEED_SCHEMA
from golden import block_line


def _call(tid, program, function, inputs):
    return {"id": tid, "program": program, "function": function,
            "inputs": [{"type": "public", "value": v} for v in inputs], "outputs": []}


def _tx(txid, index, calls, status="accepted"):
    return {"index": index, "status": status, "type": "execute",
            "transaction": {"id": txid, "execution": {"transitions": calls}}}


def _pack(text):
    return str(int.from_bytes(text.encode(), "big")) + "u128"


def _lake(spark):
    register = [
        _tx("reg1", 0, [_call("r1", "token_registry.aleo", "register_token",
                              ["11field", _pack("Token One"), _pack("ONE"), "2u8", "1000u128", "false", "aleo1x"])]),
        _tx("reg2", 1, [_call("r2", "token_registry.aleo", "register_token",
                              ["22field", _pack("Token Two"), _pack("TWO"), "3u8", "1000u128", "true", "aleo1y"])]),
    ]
    swap = _tx("s1", 2, [
        _call("a", "arcn_xpool_v1.aleo", "swap_exact", []),
        _call("b", "ARCN_xpool_v1.aleo", "Swap_Final", []),
        _call("c", "arcn_compliance_v1.aleo", "report", ["aleo1sfield", "x", "11field", "22field", "500u128", "7000u128"]),
        _call("d", "arcn_compliance_v1.aleo", "report", ["aleo1sfield", "x", "99field", "22field", "5u128", "7u128"]),
    ])
    liq = _tx("l1", 3, [
        _call("e", "arcn_pool_v2.aleo", "remove_liquidity", []),
        _call("f", "arcn_pool_v2.aleo", "add_liquidity", []),
        _call("g", "arcn_pool_v2.aleo", "credits_liq_helper", []),
        _call("h", "arcn_pool_v2.aleo", "report", ["p", "aleo1prov", "11field", "22field", "1234u128", "5u64"]),
    ])
    line = block_line(10, 1725465600, txs=register + [swap, liq])
    feed = spark.createDataFrame([(line, 0, "f/a/b/0_1/x.json", dt.datetime(2024, 9, 5))], FEED_SCHEMA)
    return Lake(spark, "/unused", feed=feed)


def test_tokens_decode(spark):
    tokens = {r.token_id: r for r in _lake(spark).tokens.collect()}
    assert tokens["11field"].token_name == "Token One" and tokens["11field"].symbol == "ONE"
    assert tokens["22field"].decimals == 3 and tokens["22field"].external_auth_required is True
    assert tokens["3443843282313283355522573239085696902919850365217539366784739393210722344986field"].symbol == "ALEO"


def test_swaps_pair_reports_with_last_swap_call(spark):
    lake = _lake(spark)
    rows = sorted(lake.swaps.collect(), key=lambda r: r.report_index)
    assert [r.root_action for r in rows] == ["ARCN_xpool_v1.aleo/Swap_Final"] * 2
    first, second = rows
    assert (first.swapper, first.from_symbol, first.from_amount, first.to_symbol, first.to_amount) == (
        "aleo1s", "ONE", 5.0, "TWO", 7.0)
    assert second.from_symbol is None and second.from_amount is None
    (fact,) = lake.fact_swaps.collect()
    assert fact.from_id == "11field" and fact.platform == "Arcane Finance"


def test_liquidity_takes_smallest_root_and_skips_credits_calls(spark):
    (row,) = _lake(spark).liquidity.collect()
    assert row.root_action == "arcn_pool_v2.aleo/add_liquidity" and row.liquidity_action == "Add"
    assert row.liquidity_provider == "aleo1prov"
    assert row.token1_amount_unadj == 1234 and row.token1_amount == 12.34
    assert row.token2_amount_unadj == 5 and row.token2_symbol == "TWO"
