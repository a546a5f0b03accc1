"""Jobs over many tables parse the feed once, and find the newest arrivals of any time."""

import datetime as dt
import json

from chainlake.lake import Lake
from chainlake.operators.store import TableStore
from chainlake.plans import blocks as B
from chainlake.plans import ingest as G
from chainlake.sources.feed import FEED_SCHEMA

NOON = dt.datetime(2024, 9, 4, 12)


def lines(*arrivals):
    """Made-up lines: (height, hour, file, hash)."""
    block = lambda height, name: {"block_hash": name, "header": {"metadata": {"height": height, "network": 0, "timestamp": 1725451200}}}
    return [(json.dumps({"data": block(height, name)}), 0, file, NOON + dt.timedelta(hours=hour)) for height, hour, file, name in arrivals]


ARRIVALS = lines((1, 0, "a", "x"), (1, 2, "a", "y"), (1, 2, "b", "w"), (1, 2, "b", "v"), (1, 5, "a", "z"), (2, 3, "c", "p"), (2, 3, "c", "p"))


def test_newest_arrivals_of_any_time(spark):
    feed = spark.createDataFrame(ARRIVALS, FEED_SCHEMA)
    arrived = B.arrivals(G.parse_feed(feed))
    rows = lambda kept: sorted(kept.select("block_id", "block_hash", "file_name", "inserted_timestamp").collect())
    for hour in range(8):
        before = NOON + dt.timedelta(hours=hour)
        seen = spark.createDataFrame([line for line in ARRIVALS if line[3] < before], FEED_SCHEMA)
        assert rows(B.kept_before(arrived, before)) == rows(B.kept_blocks(G.parse_feed(seen)))


def test_tables_of_stored_blocks_do_not_read_the_feed_again(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    feed = spark.createDataFrame(ARRIVALS, FEED_SCHEMA).mapInPandas(counted, FEED_SCHEMA)
    lake = Lake(spark, str(tmp_path), feed)
    lake.keep_blocks(TableStore(spark, str(tmp_path)))
    assert sorted(r.block_hash for r in lake.fact_blocks.collect()) == ["p", "z"]
    assert lake.transactions.count() == lake.solutions.count() == 0
    assert read.value == len(ARRIVALS)
