"""A hand-written block and edge-case feed lines (made up for the tests)."""

import json

GOLDEN_BLOCK = {
    "block_hash": "h100", "previous_hash": "h99",
    "header": {"metadata": {"network": 0, "height": 100, "round": 202, "timestamp": 1725465600,
                            "coinbase_target": 500, "cumulative_proof_target": 30,
                            "cumulative_weight": 18446744073709551615}},
    "ratifications": [{"type": "block_reward", "amount": 23000000}, {"type": "puzzle_reward", "amount": 9000000}],
    "authority": {"subdag": {"subdag": {
        "201": [{"batch_header": {"batch_id": "b1", "author": "v1", "committee_id": "c1", "transmission_ids": []}}],
        "202": [{"batch_header": {"batch_id": "b2", "author": "v2", "committee_id": "c1", "transmission_ids": ["m1"]}}],
    }}},
    "solutions": {"solutions": {"solutions": [
        {"target": 10, "partial_solution": {"solution_id": "s1", "address": "p1", "counter": 1, "epoch_hash": "e1"}},
        {"target": 20, "partial_solution": {"solution_id": "s2", "address": "p2", "counter": 2, "epoch_hash": "e1"}},
    ]}},
    "transactions": [
        {"index": 0, "status": "accepted", "type": "execute", "transaction": {
            "id": "t1",
            "execution": {"transitions": [{
                "id": "x1", "program": "credits.aleo", "function": "transfer_public", "inputs": [],
                "outputs": [{"type": "future", "value": "{\n arguments: [\n a1,\n a2,\n 2500000u64\n ]\n}"}]}]},
            "fee": {"transition": {
                "id": "f1", "program": "credits.aleo", "function": "fee_public",
                "inputs": [{"type": "public", "value": "30000u64"}, {"type": "public", "value": "4000u64"},
                           {"type": "public", "value": "7field"}],
                "outputs": [{"type": "future", "value": "{\n arguments: [\n a1,\n 34000u64\n ]\n}"}]}}}},
        {"index": 1, "status": "rejected", "type": "execute", "transaction": {
            "id": "t2",
            "fee": {"transition": {
                "id": "f2", "program": "credits.aleo", "function": "fee_private",
                "inputs": [{"type": "record"}, {"type": "public", "value": "6000u64"}],
                "outputs": [{"type": "record", "value": "record1"}]}}},
         "rejected": {"execution": {"transitions": [{
             "id": "x2", "program": "credits.aleo", "function": "transfer_private_to_public", "inputs": [],
             "outputs": [{"type": "record", "value": "record2"},
                         {"type": "future", "value": "{ arguments: [ a3, 1000000u64 ] }"}]}]}}},
        {"index": 2, "status": "accepted", "type": "deploy", "transaction": {
            "id": "t3",
            "deployment": {"edition": 0, "program": "import credits.aleo;\nprogram demo.aleo;\n",
                           "verifying_keys": []}}},
    ],
}


def golden_line() -> str:
    return json.dumps({"data": GOLDEN_BLOCK})


def block_line(height, ts, network=0, txs=None, extra=None) -> str:
    block = {"block_hash": f"h{height}", "previous_hash": f"h{height - 1}",
             "header": {"metadata": {"network": network, "height": height, "round": height * 2,
                                     "timestamp": ts}},
             "ratifications": [], "transactions": txs or []}
    block.update(extra or {})
    return json.dumps({"data": block})
