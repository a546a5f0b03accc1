"""A suite computes each table once, counts violations as a plain recount does, and stores failing rows."""

import datetime as dt

from pyspark.sql import functions as F

from chainlake import jobs
from chainlake.operators.checks import Check, TableChecks, check_suite

NOON = dt.datetime(2024, 9, 4, 12)


def test_planted_faults_fail_their_checks_only(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    # Made-up rows: a missing name, a negative price, a repeated id, and null ids, which are no repeats.
    rows = [(1, "a", 1.0), (2, None, 2.0), (3, "c", -1.0), (3, "d", None), (None, "e", 0.0), (None, "f", 0.0)]
    items = spark.createDataFrame(rows, "id long, name string, price double").withColumn("at", F.lit(NOON))
    items = items.mapInPandas(counted, items.schema)
    good = spark.createDataFrame([(1, NOON)], "id long, at timestamp")
    tables = [
        TableChecks("items", items, ("name",), {"price_not_negative": F.col("price") < 0}, (("id",), ("id", "name")), "at", 60),
        TableChecks("good", good, ("id",), keys=(("id",),), time="at", max_age=3600, warnings=("id_not_null",)),
        TableChecks("none", good.limit(0), ("id",), time="at", max_age=3600, warnings=("fresh",)),
    ]
    extra = Check("known_ids", "items", lambda kept: kept["items"].join(kept["good"], "id", "left_anti"), tolerated=9)
    report = check_suite(spark, tables, [extra], NOON + dt.timedelta(minutes=5), str(tmp_path / "failures")).collect()
    found = {(r.table_name, r.check_name.removeprefix(f"{r.table_name}_")): (r.failures, r.status) for r in report}
    assert found == {
        ("items", "name_not_null"): (1, "fail"), ("items", "price_not_negative"): (1, "fail"),
        ("items", "id_unique"): (1, "fail"), ("items", "id_name_unique"): (0, "pass"), ("items", "fresh"): (1, "fail"),
        ("good", "id_not_null"): (0, "pass"), ("good", "id_unique"): (0, "pass"), ("good", "fresh"): (0, "pass"),
        ("none", "id_not_null"): (0, "pass"), ("none", "fresh"): (1, "warn"),
        ("items", "known_ids"): (5, "pass"), (None, "TOTAL"): (10, "pass=6 warn=1 fail=4"),
    }
    assert computed.value == len(rows)
    stored = spark.read.parquet(str(tmp_path / "failures" / "items" / "name_not_null")).collect()
    assert [(r.id, r.name) for r in stored] == [(2, None)]


def test_daily_checks_cover_every_fact_table(spark, mid_dir):
    rows = jobs.daily_recent_tests(spark, mid_dir).collect()
    tables = {r.table_name for r in rows if r.check_name.endswith("_unique")}
    assert tables == {"fact_blocks", "fact_block_round_batches", "fact_block_solutions", "fact_transactions", "fact_transitions",
                      "fact_transfers", "fact_swaps", "fact_liquidity_pool_actions"}
    assert {r.table_name for r in rows if r.check_name.endswith("_fresh")} == tables - {"fact_liquidity_pool_actions"}
