import os
import tempfile

from chainlake.plans import ingest as G
from chainlake.sources import read_feed_files, read_shared
from golden import block_line


def test_read_feed_files_takes_path_and_registration_time(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="landing-"), "feed")
    folder = os.path.join(root, "blocks", "mainnet", "20000_1726240834")
    os.makedirs(folder)
    # Made-up landed file: two blocks and one failed fetch.
    with open(os.path.join(folder, "part_000.json"), "w") as fh:
        fh.write(block_line(20001, 1725465600) + "\n")
        fh.write('{"data": {"error": {"code": 429}}, "block_number": 20002}\n')
        fh.write(block_line(20003, 1725465700) + "\n")
    feed = read_feed_files(spark, "file://" + root)
    rows = feed.collect()
    assert len(rows) == 3
    assert {r.file_name for r in rows} == {"feed/blocks/mainnet/20000_1726240834/part_000.json"}
    assert {r.partition_key for r in rows} == {20000}
    assert all(r.inserted_timestamp is not None for r in rows)
    assert sorted(r.block_number for r in G.ingest_raw_blocks(feed).collect()) == [20001, 20003]


def test_shared_feeds_read_with_declared_schema(spark, small_dir):
    labels = read_shared(spark, os.path.join(small_dir, "address_labels.parquet"), "address_labels")
    assert labels.schema["modified_timestamp"].dataType.simpleString() == "timestamp"
    assert labels.count() > 0
