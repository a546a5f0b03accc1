"""Jobs that keep state between runs, the quarantine, and the stream of raw files."""

import json

from chainlake import jobs
from chainlake.lake import Lake
from chainlake.operators.store import TableStore
from chainlake.plans import ingest as G
from chainlake.sources.feed import FEED_SCHEMA
from chainlake.streaming import run_raw_file_stream

# Made-up lines: three usable ones, and each kind that is not.
LINES = {
    '{"data":{"header":{"metadata":{"height":5}}}}': None,
    '{"data":{"header":{"metadata":{"height":6}}}}': None,
    '{"data":{"header":{}}}': None,
    '{"data":{"header":{"metadata":{"height"': ("invalid_json", None, None),
    "": ("invalid_json", None, None),
    "null": ("no_data_object", None, None),
    '[{"data":{}}]': ("no_data_object", None, None),
    '{"data":7,"block_number":6}': ("no_data_object", 6, True),
    '{"block_number":8}': ("no_data_object", 8, False),
    '{"data":{"error":null,"header":{"metadata":{"height":5}}}}': ("failed_fetch", 5, True),
    '{"data":{"error":{"code":1}},"block_number":9}': ("failed_fetch", 9, False),
}


def test_usable_and_quarantined_lines_are_all_lines(spark):
    rows = [(line, 0, f"f{i % 3}", None) for i, line in enumerate([*LINES, *LINES])]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    lines = G.classified_lines(feed)
    found = [(r.line, (r.reason, r.block_number, r.recovered)) for r in G.quarantined(lines).collect()]
    assert sorted(found, key=str) == sorted([(k, v) for k, v in LINES.items() if v] * 2, key=str)
    assert lines.where("reason IS NULL").count() == G.ingest_raw_blocks(feed).count() == 6


def test_raw_files_survive_restarts(spark, tmp_path):
    landing = tmp_path / "feed" / "blocks" / "mainnet"

    def land(name, *lines):
        (landing / name).mkdir(parents=True, exist_ok=True)
        (landing / name / "000.json").write_text("\n".join(lines))

    run = lambda: run_raw_file_stream(spark, str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "marks"), 1)
    usable = [line for line, reason in LINES.items() if reason is None]
    land("3_1", usable[0], usable[0], *LINES)
    land("4_7", usable[1])
    assert run().count() == 6
    assert run().count() == 6
    land("12_1", usable[1], usable[2])
    rows = run().collect()
    assert sorted(r.file_name for r in rows) == sorted(
        ["feed/blocks/mainnet/3_1/000.json"] * 5 + ["feed/blocks/mainnet/4_7/000.json"] + ["feed/blocks/mainnet/12_1/000.json"] * 2)
    assert {r.partition_key for r in rows} == {3, 4, 12} and all(r.inserted_timestamp for r in rows)
    assert {json.dumps(json.loads(r.data)) for r in rows} == {json.dumps(json.loads(line)["data"]) for line in usable}


def test_a_second_ingest_run_merges_into_the_first_ledger(spark, mid_dir, tmp_path):
    lake = Lake(spark, mid_dir)
    first = "2024-09-20 00:00:00"
    store = TableStore(spark, str(tmp_path))
    seen = []
    for as_of, days in ((first, 30), (str(lake.as_of), 2)):
        jobs.realtime_ingest_run(spark, mid_dir, as_of=as_of, head=300, limit=400, days=days, store_dir=str(tmp_path))
        seen.append({r.block_number for r in store.read("landed_heights").collect()})
    assert seen[0] <= seen[1]
    missing = {r.block_number for r in store.read("request_manifest").collect()}
    assert missing == set(range(301)) - seen[1]


def test_audits_add_rows_and_leave_earlier_ones_alone(spark, small_dir, tmp_path):
    run = lambda *times: {(r.test_name, r.test_timestamp): tuple(r) for r in jobs.child_audit_history(spark, small_dir, times, str(tmp_path)).collect()}
    first = run("2024-09-25 00:00:00")
    both = run("2024-10-20 00:00:00")
    assert len(first) == 2 and len(both) == 4 and all(both[key] == row for key, row in first.items())
    # The second run starts three days before the first one's last block, or at its lowest finding.
    for name in ("transactions", "transitions"):
        old, new = sorted((row for key, row in both.items() if key[0] == name), key=lambda row: row[1])
        assert new[2] > old[2] or old[8]
