"""Tracing of funds through the transfer ledger, and one profile for each address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Transfers of one sender are spread over this many parts by receiver, so a busy one is no hot key.
SPREAD = 16


def exchange_fund_trace(transfers: DataFrame, labels: DataFrame, spread: int = SPREAD) -> DataFrame:
    """Addresses that native credits leaving exchanges can have reached, with the fewest transfers and the earliest time.

    Money moves on only at or after the time it arrived.  Each round follows the transfers of
    the addresses that were reached for the first time, or earlier than known, in the round
    before; so after round n every address has its earliest arrival over at most n transfers.
    Transfers back to an exchange start no new chain, as it can always have sent the first one.
    """
    exchanges = labels.where(F.col("label_type") == "cex").select(F.col("address").alias("receiver")).distinct()
    paid = F.col("is_native") & F.col("tx_succeeded") & (F.col("amount") > 0) & (F.col("sender") != F.col("receiver"))
    moves = (
        transfers.where(paid & F.col("block_timestamp").isNotNull())
        .select("sender", "receiver", F.col("block_timestamp").alias("at"))
        .distinct()
        .join(exchanges, "receiver", "left_anti")
        .withColumn("part", F.pmod(F.hash("receiver"), F.lit(spread)))
        .checkpoint()
    )
    parts = F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part")
    latest = exchanges.select(F.col("receiver").alias("sender"), F.lit(None).cast("timestamp").alias("since"))
    reached, hops = None, 0
    while reached is None or not latest.isEmpty():
        hops += 1
        onward = moves.join(latest.select("sender", "since", parts), ["sender", "part"])
        arrivals = (
            onward.where(F.col("since").isNull() | (F.col("at") >= F.col("since")))
            .groupBy(F.col("receiver").alias("address"))
            .agg(F.min("at").alias("reached_at"))
            .select("address", F.lit(hops).alias("hops"), "reached_at", F.lit(None).cast("timestamp").alias("known"))
        )
        if reached is not None:
            arrivals = reached.withColumn("known", F.col("reached_at")).unionByName(arrivals)
        reached = arrivals.groupBy("address").agg(
            F.min("hops").alias("hops"), F.min("reached_at").alias("reached_at"), F.min("known").alias("known")
        ).checkpoint()
        earlier = F.col("known").isNull() | (F.col("reached_at") < F.col("known"))
        latest = reached.where(earlier).select(F.col("address").alias("sender"), F.col("reached_at").alias("since"))
        reached = reached.drop("known")
    return reached


def address_profiles(transactions: DataFrame, transfers: DataFrame, solutions: DataFrame, batches: DataFrame,
                     labels: DataFrame) -> DataFrame:
    """Activity, fees, transfers, rewards and name of every address found in the chain tables.

    Each table is totalled per address before the totals meet.  Distinct counts go through one
    row for each pair, which spreads busy addresses.
    """
    seen = (F.min("block_timestamp").alias("first_seen"), F.max("block_timestamp").alias("last_seen"))
    by = lambda table, column: table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("address"))
    sides = F.array(
        F.struct(F.col("sender").alias("address"), F.col("receiver").alias("other"), F.lit(1).alias("sent")),
        F.struct(F.col("receiver").alias("address"), F.col("sender").alias("other"), F.lit(0).alias("sent")),
    )
    moves = transfers.where("tx_succeeded").select("block_timestamp", F.inline(sides))
    totals = [
        by(transactions, "fee_payer").agg(
            *seen, F.count_distinct("tx_id").alias("transactions_paid"), F.sum("fee").alias("fees_paid")),
        by(moves, "address").agg(
            *seen, F.sum("sent").alias("transfers_sent"), F.sum(1 - F.col("sent")).alias("transfers_received"),
            F.count_distinct(F.when(F.col("other") != F.col("address"), F.col("other"))).alias("counterparties")),
        by(solutions, "address").agg(*seen, F.count("*").alias("solutions"), F.sum("reward").alias("rewards")),
        by(batches, "author").agg(*seen, F.count("*").alias("batches")),
    ]
    together = totals[0]
    for table in totals[1:]:
        together = together.unionByName(table, allowMissingColumns=True)
    sums = {"transactions_paid": "bigint", "fees_paid": "decimal(38,6)", "transfers_sent": "bigint", "transfers_received": "bigint",
            "counterparties": "bigint", "solutions": "bigint", "rewards": "decimal(38,12)", "batches": "bigint"}
    profiles = together.groupBy("address").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        *(F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in sums.items()),
    )
    names = labels.groupBy("address").agg(F.min("address_name").alias("address_name"))
    return profiles.join(names, "address", "left").select("address", "address_name", "first_seen", "last_seen", *sums)
