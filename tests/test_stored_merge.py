"""Merges through the table store, interrupted refreshes, and values beyond common sizes."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainlake.functions.chain import scale_down
from chainlake.lake import Lake
from chainlake.operators.store import TableStore
from chainlake.plans import refresh as R
from chainlake.plans import transactions as X
from chainlake.plans.analytics import label_per_address
from chainlake.sources.feed import FEED_SCHEMA

SCHEMA = "key int, value string, day date"
ONE, TWO = dt.date(2024, 9, 4), dt.date(2024, 9, 5)


@pytest.fixture()
def store(spark, tmp_path):
    table = TableStore(spark, str(tmp_path))
    table.write("t", spark.createDataFrame([(1, "a", ONE), (2, "b", TWO), (3, "c", None), (4, "d", None)], SCHEMA), "day")
    return table


def merged(store, rows):
    store.merge("t", store.spark.createDataFrame(rows, SCHEMA), ["key"], "day")
    return sorted((r.key, r.value, r.day) for r in store.read("t").collect())


def test_row_that_moves_leaves_no_copy_in_an_emptied_partition(store):
    assert merged(store, [(1, "A", TWO)]) == [(1, "A", TWO), (2, "b", TWO), (3, "c", None), (4, "d", None)]


def test_rows_without_a_date_survive_a_merge_into_their_partition(store):
    assert merged(store, [(3, "C", None)]) == [(1, "a", ONE), (2, "b", TWO), (3, "C", None), (4, "d", None)]


def test_few_keys_leave_the_rows_of_table_and_batch_in_place(spark, store, monkeypatch):
    plans, add = [], TableStore._add

    def noted(self, name, df, *rest):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        add(self, name, df, *rest)

    monkeypatch.setattr(TableStore, "_add", noted)
    batch = spark.createDataFrame([(1, "A", ONE), (5, "E", TWO)], SCHEMA)
    store.merge("t", batch, ["key"], "day", keep=("value",), few=True)
    assert rows_of(store) == [(1, "a", ONE), (2, "b", TWO), (3, "c", None), (4, "d", None), (5, "E", TWO)]
    joins = [line for line in plans[0].splitlines() if "Join " in line]
    assert joins and all("strategy=broadcast" in line for line in joins)


def rows_of(store):
    return sorted((r.key, r.value, r.day) for r in store.read("t").collect())


@pytest.mark.parametrize("write", ["merge", "write", "replace_range", "append"])
def test_a_write_that_stops_half_way_changes_nothing(store, write):
    before = rows_of(store)
    fails = F.when(F.col("key") == 9, F.raise_error(F.lit("stopped"))).otherwise(F.col("value"))
    good = store.spark.createDataFrame([(1, "A", TWO), (9, "z", TWO), (5, "e", ONE)], SCHEMA).repartition(3, "key")
    arguments = {"merge": (["key"], "day"), "write": ("day",), "replace_range": ("day", ONE), "append": ()}[write]
    with pytest.raises(Exception, match="stopped"):
        getattr(store, write)("t", good.withColumn("value", fails), *arguments)
    assert rows_of(store) == before
    assert len(store.unused_folders("t")) == 1
    assert merged(store, [(1, "A", TWO)]) == [(1, "A", TWO), *before[1:]]


def test_a_merge_writes_only_the_partitions_it_touches(store):
    files = lambda: {file for file in store.read("t").inputFiles() if "day=2024-09-04" not in file}
    old = files()
    merged(store, [(1, "A", ONE), (5, "e", ONE)])
    assert files() == old and old


def test_new_keys_are_written_beside_the_stored_rows(store):
    old = set(store.read("t").inputFiles())
    assert merged(store, [(5, "e", ONE), (6, "f", None)]) == [
        (1, "a", ONE), (2, "b", TWO), (3, "c", None), (4, "d", None), (5, "e", ONE), (6, "f", None)]
    assert old < set(store.read("t").inputFiles())


@pytest.mark.parametrize("column", [None, "day"])
def test_a_partition_does_not_grow_by_folders_for_ever(spark, tmp_path, monkeypatch, column):
    monkeypatch.setattr("chainlake.operators.store.MOST_FOLDERS", 2)
    table = TableStore(spark, str(tmp_path))
    for key in range(4):
        table.merge("t", spark.createDataFrame([(key, "x", ONE)], SCHEMA).coalesce(1), ["key"], column, keep=("value",))
    assert [r.key for r in table.read("t").orderBy("key").collect()] == [0, 1, 2, 3]
    assert len({file.split("batch=")[1].split("/")[0] for file in table.read("t").inputFiles()}) == 2


def test_only_lines_of_blocks_that_arrived_again_are_shuffled(spark):
    at = dt.datetime(2024, 9, 4)
    rows = [(0, n, f"text {n}", "f", at) for n in range(50)]
    rows += [(0, 7, "text 8", "f", at), (0, 9, "old", "g", at - dt.timedelta(1)), (None, 3, "a", "f", at), (None, 3, "b", "f", at), (1, 7, "z", "f", at)]
    arrived = spark.createDataFrame(rows, "network_id long, block_id long, line string, file_name string, inserted_timestamp timestamp")
    newest = R.newest_lines(arrived)
    texts = {(r.network_id, r.block_id): r.line for r in newest.collect()}
    assert newest.count() == len(texts) == 52
    assert texts == {(0, n): f"text {n}" for n in range(50)} | {(0, 7): "text 8", (None, 3): "b", (1, 7): "z"}
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "hashpartitioning" not in plan


def test_facts_need_no_join_where_ids_occur_once(spark, small_dir):
    lake = Lake(spark, small_dir)
    once = lake.txf.groupBy("tx_id").count().where("count = 1").select("tx_id")
    facts = X.fact_transactions_of_blocks(lake.txf.join(once, "tx_id", "left_semi").select(*lake.txf.columns))
    joined = lake.fact_transactions.join(once, "tx_id", "left_semi").select(*facts.columns)
    assert facts.count() and facts.exceptAll(joined).isEmpty() and joined.exceptAll(facts).isEmpty()


def test_an_id_in_two_blocks_meets_both_fees(spark, tmp_path):
    # Made up for the test: the transaction lands in a second block of the same day, in a later run.
    def line(height, fee):
        call = {"id": f"c{height}", "program": "credits.aleo", "function": "fee_public", "inputs": [{"type": "public", "value": f"{fee}u64"}]}
        tx = {"status": "accepted", "type": "execute", "index": 0, "transaction": {"id": "tx", "fee": {"transition": call}}}
        block = {"header": {"metadata": {"height": height, "network": 0, "timestamp": 1725462000 + height}}, "transactions": [tx]}
        return json.dumps({"data": block}), 0, "f", dt.datetime(2024, 9, 5, height)

    table = TableStore(spark, str(tmp_path))
    prices = spark.createDataFrame([], "hour timestamp")
    for height in (1, 2):
        R.run_once(spark, table, spark.createDataFrame([line(height, height)], FEED_SCHEMA), prices, dt.datetime(2024, 9, 6), refresh_metrics=False)
    rows = table.read("fact_transactions").select("block_id", "fee_raw").collect()
    assert sorted((r.block_id, int(r.fee_raw)) for r in rows) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_a_table_may_be_replaced_by_what_is_read_from_it(store):
    store.write("t", store.read("t").where("key < 3"), "day")
    assert rows_of(store) == [(1, "a", ONE), (2, "b", TWO)]
    store.write("t", store.read("t").where("key > 3"), "day")
    assert rows_of(store) == [] and store.read("t").columns == ["key", "value", "day"]
    assert store.read("missing") is None


def test_replaced_dates_without_new_rows_go(store):
    store.replace_range("t", store.spark.createDataFrame([(7, "g", TWO)], SCHEMA), "day", ONE)
    assert rows_of(store) == [(3, "c", None), (4, "d", None), (7, "g", TWO)]


def test_appended_rows_leave_earlier_ones_alone(spark, tmp_path):
    history = TableStore(spark, str(tmp_path))
    for key in (1, 2, 3):
        history.append("h", spark.createDataFrame([(key, "x", ONE)], SCHEMA))
    assert sorted(r.key for r in history.read("h").collect()) == [1, 2, 3]


def test_a_refresh_reads_text_of_touched_dates_only(spark, tmp_path):
    lines = TableStore(spark, str(tmp_path))
    rows = [(0, i, f"text {i}", dt.date(2024, 9, 1 + i // 10)) for i in range(100)]
    lines.write("kept", spark.createDataFrame(rows, "network_id long, block_id long, line string, block_date date"), "block_date")
    heights = spark.createDataFrame([(11,), (13,), (42,), (900,)], "block_id long")
    found = R.lines_at(lines.read("kept"), heights)
    assert sorted(r.block_id for r in found.collect()) == [11, 13, 42]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [block_date" in plan and "GreaterThanOrEqual(block_id,11)" in plan
    assert R.lines_at(lines.read("kept"), heights.where("block_id = 900")).count() == 0


@pytest.mark.parametrize("step", ["refresh_block_tables", "refresh_fact_transactions", "refresh_registry"])
def test_interrupted_refresh_is_made_good_by_the_next(spark, small_dir, tmp_path, monkeypatch, step):
    lake = Lake(spark, small_dir)
    lines = lake.feed.orderBy("inserted_timestamp").limit(12)
    run = lambda store: R.run_once(spark, store, lines, lake.shared("native_price_feed"), lake.as_of, refresh_metrics=False)
    whole, broken = TableStore(spark, f"{tmp_path}/whole"), TableStore(spark, f"{tmp_path}/broken")
    run(whole)
    real = getattr(R, step)

    def stops(*args, **options):
        real(*args, **options)
        raise RuntimeError("stopped")

    monkeypatch.setattr(R, step, stops)
    with pytest.raises(RuntimeError):
        run(broken)
    monkeypatch.setattr(R, step, real)
    assert run(broken)
    for name in ("kept_lines", "decode_blocks", "fact_transitions", "fact_transactions"):
        rows = [store.read(name).select("block_id").groupBy("block_id").count() for store in (whole, broken)]
        assert {tuple(r) for r in rows[0].collect()} == {tuple(r) for r in rows[1].collect()}


def test_long_amounts_are_scaled_exactly(spark):
    raw = spark.createDataFrame([("9" * 38,), ("1" * 33,), ("5",)], "text string")
    scaled = raw.select(scale_down(F.col("text").cast("decimal(38,0)")).alias("v")).collect()
    assert [r.v for r in scaled] == [Decimal("9" * 32 + "." + "9" * 6), Decimal("1" * 27 + ".111111"), Decimal("0.000005")]


def test_a_name_beats_no_name(spark):
    labels = spark.createDataFrame(
        [("x", None, "cex", "p"), ("x", "b", "dex", "q")], "address string, address_name string, label_type string, project_name string"
    )
    assert label_per_address(labels).first().address_name == "b"
