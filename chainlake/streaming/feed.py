"""Streams over the landing folder of feed files.

The file source records every consumed file in its checkpoint, so a stopped stream
resumes with the files it has not seen, and a micro-batch that fails is replayed with
the same files.  Each micro-batch is folded into the stored tables with the same steps
as a batch refresh (``foreachBatch``); those steps are idempotent, so a replay changes
nothing.  Late files simply arrive in a later micro-batch and revise what they touch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators.store import TableStore
from chainlake.plans import alerts as A
from chainlake.plans import ingest as G
from chainlake.plans import metrics as H
from chainlake.plans import refresh as R
from chainlake.sources.feed import FEED_SCHEMA, stream_feed_files


def read_feed_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines of files landing under ``landing_dir`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def _run(stream: DataFrame, checkpoint_dir: str, handler, name: str) -> None:
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_block_stream(spark: SparkSession, landing_dir: str, store_root: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> TableStore:
    """Consume all available feed files into the decoded chain tables, then stop.

    Each micro-batch keeps the newest arrival per block, rewrites blocks, transactions,
    calls, fees and transfers of the heights it touched, and refreshes fact transactions.
    """
    store = TableStore(spark, store_root)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        folded = R.fold_lines(spark, store, batch)
        if folded is None:
            return
        kept, dates, commit = folded
        touched = R.refresh_block_tables(store, kept, dates)
        R.refresh_fact_transactions(store, kept, touched["touched_txs"], touched["lo"])
        commit()
        kept.unpersist()

    _run(read_feed_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger),
         checkpoint_dir, handle, "chain_blocks")
    return store


def run_landed_heights_stream(spark: SparkSession, landing_dir: str, store_root: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None) -> TableStore:
    """Keep the landed-height ledger current: each micro-batch's heights replace older entries."""
    store = TableStore(spark, store_root)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        recent = G.landed_heights(G.parse_feed(batch))
        stored = store.read("landed_heights")
        if stored is not None:
            old = stored.select(
                F.col("block_number").alias("__b"),
                F.struct("inserted_timestamp", "file_name").alias("__old"),
            )
            joined = recent.join(old, recent["block_number"].eqNullSafe(old["__b"]), "left")
            recent = joined.where(
                F.col("__old").isNull() | (F.struct("inserted_timestamp", "file_name") > F.col("__old"))
            ).drop("__b", "__old")
        store.merge("landed_heights", recent.checkpoint(eager=True), ["block_number"], None)

    _run(read_feed_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger),
         checkpoint_dir, handle, "landed_heights")
    return store


def run_tx_metrics_stream(spark: SparkSession, landing_dir: str, store_root: str, checkpoint_dir: str,
                          as_of, max_files_per_trigger: int | None = None) -> TableStore:
    """Hourly transaction metrics kept current from the feed stream.

    Exact distinct counts cannot be kept as streaming aggregation state, so each
    micro-batch refreshes the stored transactions and then recomputes every hour from the
    earliest hour it touched, replacing those hours (late lines revise closed hours).
    """
    store = TableStore(spark, store_root)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        folded = R.fold_lines(spark, store, batch)
        if folded is None:
            return
        kept, dates, commit = folded
        touched = R.refresh_block_tables(store, kept, dates)
        R.refresh_fact_transactions(store, kept, touched["touched_txs"], touched["lo"])
        kept.unpersist()
        lo = touched["lo"]
        if lo is None:
            commit()
            return
        hour = lo.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        day = _dt.datetime(hour.year, hour.month, hour.day)
        txs = store.read("fact_transactions").where(F.col("block_timestamp") >= F.lit(day))
        hourly = H.tx_metrics_hourly(txs, as_of).withColumn("block_date", F.to_date("block_timestamp_hour"))
        store.replace_range("tx_metrics_hourly", hourly, "block_date", day.date())
        commit()

    _run(read_feed_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger),
         checkpoint_dir, handle, "tx_metrics_hourly")
    return store


def run_raw_file_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume all text files landed so far into a table of usable blocks, then stop; returns the table.

    The checkpoint records every file taken, and the table's own log every micro-batch
    written.  A batch that stops half way is written again under its number, and readers skip
    files that no log entry names, so restarts lose and add no line.
    """
    lines = G.ingest_raw_blocks(stream_feed_files(spark, landing_dir, max_files_per_trigger))
    query = (
        lines.writeStream.queryName("raw_files").format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(table_dir)
    )
    query.awaitTermination()
    return spark.read.schema(lines.schema).parquet(table_dir)


def run_transfer_alert_stream(spark: SparkSession, landing_dir: str, store_root: str, checkpoint_dir: str, labels: DataFrame,
                              min_amount: int = 100, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume all available feed files, add their large transfers to the stored table, and return all alerts.

    Batches are only ever added.  One that is repeated after a stop adds the same transfers
    again, which are one alert when read.
    """
    store = TableStore(spark, store_root)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        store.append("large_transfers", A.large_transfers(G.parse_feed(batch), min_amount))

    _run(read_feed_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger),
         checkpoint_dir, handle, "transfer_alerts")
    return A.named_alerts(store.read("large_transfers"), labels)
