"""Alerts of large transfers from files that land in any order, some twice."""

import datetime as dt

from pyspark.sql import functions as F

from chainlake.lake import Lake
from chainlake.streaming.feed import run_transfer_alert_stream


def test_alerts_equal_the_transfers_of_all_lines_in_any_order(spark, mid_dir, tmp_path):
    lake = Lake(spark, mid_dir)
    large = "is_native AND tx_succeeded AND amount >= 100"
    key = ["tx_id", "transition_id", "index"]
    expected = {tuple(r) for r in lake.fact_transfers.where(large).select(*key, "sender", "amount").collect()}
    found = []
    for order in (1, -1):
        place = tmp_path / str(order)
        parts = [lake.feed.where(F.pmod(F.hash("file_name"), F.lit(2)) == i) for i in (0, 1)][::order]
        again = lake.feed.withColumn("inserted_timestamp", F.lit(dt.datetime(2030, 1, 1)))
        for wave in (*parts, again):
            wave.coalesce(2).write.mode("append").parquet(str(place / "landing"))
            alerts = run_transfer_alert_stream(spark, *(str(place / name) for name in ("landing", "tables", "marks")), lake.labels)
        found.append(sorted(map(tuple, alerts.collect()), key=str))
        rows = {tuple(r) for r in alerts.select(*key, "sender", "amount").collect()}
        assert expected and expected <= rows and len(found[-1]) == alerts.select(*key).distinct().count()
        assert alerts.where("landed_at >= '2030-01-01'").isEmpty()
    assert found[0] == found[1]
