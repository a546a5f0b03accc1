import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from chainlake.operators import checks as Q
from chainlake.operators.dedup import latest_per_key
from chainlake.operators.merge import replace_by_key, upsert, upsert_bounded
from chainlake.operators.sequence import gap_ranges, sequence_gaps


def test_latest_per_key_nulls_and_ties(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, 5, "b"), (None, 1, "c"), (None, 1, "b"), (2, 3, "z")], "k int, t int, f string"
    )
    got = {r.k: (r.t, r.f) for r in latest_per_key(df, ["k"], ["t desc"]).collect()}
    # Descending puts NULL first; remaining ties fall to the other columns.
    assert got == {1: (None, "a"), None: (1, "b"), 2: (3, "z")}


def test_upsert_keeps_first_insert_time(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 10)], "id int, v string, inserted_timestamp int")
    batch = spark.createDataFrame([(2, "B", 20, "n"), (3, "c", 20, "n")], "id int, v string, inserted_timestamp int, extra string")
    got = sorted(tuple(r) for r in upsert(target, batch, ["id"]).collect())
    assert got == [(1, "a", 10, None), (2, "B", 10, "n"), (3, "c", 20, "n")]
    again = sorted(tuple(r) for r in upsert(upsert(target, batch, ["id"]), batch, ["id"]).collect())
    assert again == got


def test_replace_by_key_keeps_batch_repeats(spark):
    target = spark.createDataFrame([(1, 1.0), (2, 2.0)], "id int, p double")
    batch = spark.createDataFrame([(2, 5.0), (2, 6.0)], "id int, p double")
    got = sorted(tuple(r) for r in replace_by_key(target, batch, ["id"]).collect())
    assert got == [(1, 1.0), (2, 5.0), (2, 6.0)]


def test_upsert_bounded_leaves_old_rows(spark):
    d = dt.datetime
    target = spark.createDataFrame(
        [("t1", d(2024, 9, 1), 1), ("t2", d(2024, 9, 10), 1), ("t3", None, 1)], "tx_id string, ts timestamp, inserted_timestamp int"
    )
    batch = spark.createDataFrame(
        [("t1", d(2024, 9, 9), 2), ("t2", d(2024, 9, 10), 2), ("t3", d(2024, 9, 9), 2)], "tx_id string, ts timestamp, inserted_timestamp int"
    )
    got = sorted((r.tx_id, r.inserted_timestamp) for r in upsert_bounded(target, batch, ["tx_id"], "ts").collect())
    # t1's stored row predates the bound, so it stays and the batch row is inserted again.
    assert got == [("t1", 1), ("t1", 2), ("t2", 1), ("t3", 1)]


def _naive_gaps(ids):
    ids = sorted(ids)
    return sorted((b - a - 1, b, a) for a, b in zip(ids, ids[1:]) if b - a != 1)


def test_bucketed_gaps_equal_plain_lag(spark):
    rng = random.Random(7)
    ids = [i for i in range(0, 3000) if rng.random() > 0.05] + [250, 999, 1000]
    df = spark.createDataFrame([(i,) for i in ids], "block_id bigint")
    got = sorted((r.gap, r.block_id, r.prev_block_id) for r in sequence_gaps(df, "block_id", width=100).collect())
    assert got == _naive_gaps(ids)
    w = Window.orderBy("block_id")
    plain = df.withColumn("p", F.lag("block_id").over(w)).where("block_id - p != 1")
    assert plain.count() == len(got)


def test_checks(spark):
    df = spark.createDataFrame(
        [(1, "execute", None, True), (1, "bogus", "p", None), (None, None, None, False)],
        "k int, t string, payer string, ok boolean",
    )
    assert Q.check_not_null(df, "payer", F.col("ok")).count() == 1
    assert [tuple(r) for r in Q.check_unique(df, ["k"]).collect()] == [(1, 2)]
    assert [r.t for r in Q.check_accepted_values(df, "t", ["execute"]).collect()] == ["bogus"]
    types = Q.check_column_types(spark, df, [("K", ["int"]), ("missing", ["string"]), ("t", ["bigint"])])
    assert sorted(r.column_name for r in types.collect()) == ["missing", "t"]
    diff = Q.compare_subset(df.select("k", "t"), df.select("k", "t").where("k = 1"), ["k", "t"])
    assert [r.which_diff for r in diff.collect()] == ["in_actual_not_in_expected"]
