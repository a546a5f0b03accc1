"""Large native transfers, as found in landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.operators.dedup import latest_per_key
from chainlake.plans import blocks as B
from chainlake.plans import transactions as X
from chainlake.plans import transfers as T

KEY = ["tx_id", "transition_id", "index"]


def large_transfers(parsed: DataFrame, min_amount: int) -> DataFrame:
    """Succeeded native transfers of at least ``min_amount`` credits in every line with a height, with the line."""
    landed = F.struct("block_timestamp", F.col("inserted_timestamp").alias("landed_at"), "file_name", "line")
    # The decoders hand on a block's time unread, so the line travels in its place.
    blocks = B.block_header(B.block_rows(parsed)).withColumn("block_timestamp", landed)
    transfers = T.native_transfers(X.transitions_frame(X.transactions_frame(blocks)))
    return transfers.where(F.col("tx_succeeded") & (F.col("amount") >= min_amount)).select(
        *KEY, "block_id", "sender", "receiver", "amount", "block_timestamp.*")


def named_alerts(found: DataFrame, labels: DataFrame) -> DataFrame:
    """One alert for each transfer, as it landed first, with the names of sender and receiver."""
    first = latest_per_key(found, KEY, ["landed_at", "file_name", "line"])
    names = labels.groupBy("address").agg(F.min("address_name").alias("name"))
    for side in ("sender", "receiver"):
        first = first.join(names.select(F.col("address").alias(side), F.col("name").alias(f"{side}_name")), side, "left")
    return first.select(*KEY, "block_id", "block_timestamp", "sender", "receiver", "amount", "sender_name", "receiver_name", "landed_at")
