"""Analyst reports over the published chain tables.

Every report is a grouped aggregate or an equi-join that Spark partitions by its keys.
Hot keys (a bot paying a tenth of all fees) are handled by map-side partial aggregation
and, for joins, by adaptive skew splitting; label lookups are pre-aggregated to one row
per address so joins never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake import config
from chainlake.plans.balances import exact_total


def _date(col: str = "block_timestamp"):
    return F.to_date(F.col(col)).alias("block_date")


def top_fee_payers(txs: DataFrame, k: int = 100) -> DataFrame:
    """The k payers with the largest total fee (ties by address), with distinct transactions."""
    per_payer = (
        txs.where(F.col("fee_payer").isNotNull())
        .groupBy("fee_payer")
        .agg(F.sum("fee").cast("decimal(38,6)").alias("total_fee"), F.count_distinct("tx_id").alias("transactions"))
    )
    top = per_payer.orderBy(F.col("total_fee").desc_nulls_last(), F.col("fee_payer").asc()).limit(int(k))
    w = Window.orderBy(F.col("total_fee").desc_nulls_last(), F.col("fee_payer").asc())
    # The window sees only the k surviving rows.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "fee_payer", "total_fee", "transactions")


def label_per_address(labels: DataFrame) -> DataFrame:
    """One label per address: the smallest name (no name last), with that row's type and project."""
    nameless = F.col("address_name").isNull().alias("nameless")
    best = F.min(F.struct(nameless, "address_name", "label_type", "project_name")).alias("l")
    return labels.groupBy("address").agg(best).select(
        "address", "l.address_name", "l.label_type", "l.project_name"
    )


def labeled_transfers(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Transfers with the label name and type of sender and receiver (never multiplied)."""
    one = label_per_address(labels)
    s = one.select(
        F.col("address").alias("__s"), F.col("address_name").alias("sender_label"),
        F.col("label_type").alias("sender_type"),
    )
    r = one.select(
        F.col("address").alias("__r"), F.col("address_name").alias("receiver_label"),
        F.col("label_type").alias("receiver_type"),
    )
    out = transfers.join(s, transfers["sender"] == s["__s"], "left")
    out = out.join(r, out["receiver"] == r["__r"], "left")
    return out.select(
        "transition_id", "block_timestamp", "sender", "receiver", "amount", "token_address",
        "sender_label", "sender_type", "receiver_label", "receiver_type",
    )


def token_transfer_volume_daily(transfers: DataFrame, dim_tokens: DataFrame) -> DataFrame:
    """Daily transfers, volume, private transfers and participants per token.

    A volume of more than 38 digits, which the column can't hold, is null.
    """
    daily = (
        transfers.where(F.col("tx_succeeded") & F.col("token_address").isNotNull())
        .groupBy(_date(), "token_address")
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            exact_total(F.col("amount")).alias("volume"),
            F.count_if(F.col("amount").isNull()).alias("private_transfers"),
            F.count_distinct("sender").alias("senders"),
            F.count_distinct("receiver").alias("receivers"),
        )
    )
    sym = dim_tokens.select(F.col("token_id").alias("__tid"), F.col("symbol"))
    out = daily.join(sym, daily["token_address"] == sym["__tid"], "left")
    return out.select(
        "block_date", "token_address", "symbol", "transfers", "volume", "private_transfers", "senders", "receivers"
    )


def address_appearances(txs: DataFrame, transfers: DataFrame) -> DataFrame:
    """(address, block_timestamp) for every fee payer, transfer sender and transfer receiver.

    Sender and receiver come from one pass over the transfers.
    """
    payers = txs.select(F.col("fee_payer").alias("address"), "block_timestamp")
    sides = transfers.select(
        F.explode(F.array(F.col("sender"), F.col("receiver"))).alias("address"), "block_timestamp"
    )
    return payers.unionByName(sides).where(F.col("address").isNotNull())


def new_addresses_daily(txs: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per date: addresses first seen that date, and distinct addresses active that date.

    The (address, date) pairs are reduced once; a window over each address's dates marks
    its first date, so both counts come from one aggregation.
    """
    per_day = address_appearances(txs, transfers).select("address", _date()).distinct()
    first = F.min("block_date").over(Window.partitionBy("address"))
    flagged = per_day.withColumn("__first", F.col("block_date") == first)
    daily = flagged.groupBy("block_date").agg(
        F.count_if("__first").alias("new_addresses"), F.count(F.lit(1)).alias("active_addresses")
    )
    return daily.where(F.col("new_addresses") > 0).select("block_date", "new_addresses", "active_addresses")


def block_interval_daily(fact_blocks: DataFrame) -> DataFrame:
    """Daily blocks, with mean and longest seconds since the previous height (when present).

    The previous block is found by an equi-join on ``block_id - 1``, which Spark
    partitions by height instead of ordering all blocks on one task.
    """
    main = fact_blocks.where(F.col("network") == config.MAINNET_NAME).select("block_id", "block_timestamp")
    prev = main.select((F.col("block_id") + 1).alias("__next"), F.col("block_timestamp").alias("__prev_ts"))
    paired = main.join(prev, main["block_id"] == prev["__next"], "left")
    interval = F.unix_timestamp("block_timestamp") - F.unix_timestamp("__prev_ts")
    return paired.groupBy(_date()).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.avg(interval).cast("double").alias("mean_interval"),
        F.max(interval).cast("bigint").alias("max_interval"),
    )


def fee_payer_tx_share_hourly(txs: DataFrame) -> DataFrame:
    """Per hour: distinct transactions with a payer, the busiest payer and its share."""
    rows = txs.where(F.col("fee_payer").isNotNull()).select(
        F.date_trunc("hour", "block_timestamp").alias("block_timestamp_hour"), "fee_payer", "tx_id"
    )
    per_payer = rows.groupBy("block_timestamp_hour", "fee_payer").agg(F.count_distinct("tx_id").alias("n"))
    # Most transactions first, then the smallest address: the minimum of (-n, payer).
    top = per_payer.groupBy("block_timestamp_hour").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("fee_payer"))).alias("__top")
    )
    total = rows.groupBy("block_timestamp_hour").agg(F.count_distinct("tx_id").alias("transactions"))
    out = total.join(top, "block_timestamp_hour")
    return out.select(
        "block_timestamp_hour",
        "transactions",
        F.col("__top.fee_payer").alias("top_payer"),
        (-F.col("__top.neg")).alias("top_transactions"),
        ((-F.col("__top.neg")) / F.col("transactions")).cast("double").alias("top_share"),
    )


def daily_native_volume_usd(transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily native transfers, credits moved, and dollars at each transfer's hourly mean price."""
    px = (
        prices.where((F.col("symbol") == config.PRICE_SYMBOL) & F.col("token_address").isNull())
        .where(F.col("price").isNotNull())
        .groupBy(F.col("hour").alias("__hour"))
        .agg(F.avg("price").alias("__price"))
    )
    native = transfers.where(
        F.col("is_native") & F.col("tx_succeeded") & F.col("amount").isNotNull()
    ).select("block_timestamp", "amount", F.date_trunc("hour", "block_timestamp").alias("__h"))
    priced = native.join(px, native["__h"] == px["__hour"], "left")
    return priced.groupBy(_date()).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("amount").cast("decimal(38,6)").alias("volume"),
        F.round(F.coalesce(F.sum(F.col("amount").cast("double") * F.col("__price")), F.lit(0.0)), 2).alias("volume_usd"),
        F.count_if(F.col("__price").isNull()).alias("unpriced"),
    )


def exchange_flows_daily(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Daily native credits into and out of each labelled exchange project.

    Transfers between two addresses of the same project count in neither direction.
    """
    cex = (
        labels.where(F.col("label_type") == "cex")
        .groupBy("address")
        .agg(F.min("project_name").alias("project_name"))
    )
    moves = transfers.where(
        F.col("is_native") & F.col("tx_succeeded") & F.col("amount").isNotNull()
    ).select("block_timestamp", "sender", "receiver", "amount")
    s = cex.select(F.col("address").alias("__sa"), F.col("project_name").alias("__sp"))
    r = cex.select(F.col("address").alias("__ra"), F.col("project_name").alias("__rp"))
    tagged = moves.join(s, moves["sender"] == s["__sa"], "left").join(r, F.col("receiver") == F.col("__ra"), "left")
    same = F.col("__sa").isNotNull() & F.col("__ra").isNotNull() & F.col("__sp").eqNullSafe(F.col("__rp"))
    inflow = tagged.where(F.col("__ra").isNotNull() & ~same).select(
        _date(), F.col("__rp").alias("project_name"), F.col("amount").alias("inflow"),
        F.lit(None).cast("decimal(38,6)").alias("outflow"),
    )
    outflow = tagged.where(F.col("__sa").isNotNull() & ~same).select(
        _date(), F.col("__sp").alias("project_name"), F.lit(None).cast("decimal(38,6)").alias("inflow"),
        F.col("amount").alias("outflow"),
    )
    return inflow.unionByName(outflow).groupBy("block_date", "project_name").agg(
        F.coalesce(F.sum("inflow"), F.lit(0)).cast("decimal(38,6)").alias("inflow"),
        F.coalesce(F.sum("outflow"), F.lit(0)).cast("decimal(38,6)").alias("outflow"),
    )


def prover_rewards_daily(solutions: DataFrame, labels: DataFrame) -> DataFrame:
    """Daily solutions and puzzle rewards per prover, with the prover's label name."""
    daily = solutions.groupBy(_date(), "address").agg(
        F.count(F.lit(1)).alias("solutions"), F.sum("reward").cast("decimal(38,12)").alias("reward")
    )
    names = labels.groupBy(F.col("address").alias("__a")).agg(F.min("address_name").alias("address_name"))
    out = daily.join(names, daily["address"] == names["__a"], "left")
    return out.select("block_date", "address", "solutions", "reward", "address_name")


def validator_batches_daily(batches: DataFrame) -> DataFrame:
    """Daily batches authored, blocks and rounds touched, and transmissions per validator."""
    return batches.groupBy(_date(), "author").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_distinct("block_id").alias("blocks"),
        F.count_distinct("round").alias("rounds"),
        F.coalesce(F.sum(F.array_size("transmission_ids")), F.lit(0)).cast("bigint").alias("transmissions"),
    )


def program_calls_daily(transitions: DataFrame) -> DataFrame:
    """Daily calls per program and function, succeeded and failed, and distinct transactions."""
    return transitions.groupBy(_date(), "program_id", "function").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("succeeded")).alias("succeeded"),
        F.count_if(~F.col("succeeded")).alias("failed"),
        F.count_distinct("tx_id").alias("transactions"),
    )


def public_credit_flows(transfers: DataFrame) -> DataFrame:
    """Net public native credits per address: received, sent, net and number of legs."""
    moves = transfers.where(F.col("is_native") & F.col("tx_succeeded") & F.col("amount").isNotNull())
    legs = moves.select(
        F.explode(
            F.array(
                F.struct(F.col("receiver").alias("address"), F.col("amount").alias("received"),
                         F.lit(0).cast("decimal(38,6)").alias("sent")),
                F.struct(F.col("sender").alias("address"), F.lit(0).cast("decimal(38,6)").alias("received"),
                         F.col("amount").alias("sent")),
            )
        ).alias("leg")
    ).select("leg.*").where(F.col("address").isNotNull())
    return legs.groupBy("address").agg(
        F.sum("received").cast("decimal(38,6)").alias("received"),
        F.sum("sent").cast("decimal(38,6)").alias("sent"),
        (F.sum("received") - F.sum("sent")).cast("decimal(38,6)").alias("net"),
        F.count(F.lit(1)).alias("legs"),
    )


def swap_volume_by_pair_daily(swaps: DataFrame) -> DataFrame:
    """Daily swaps, swappers and volumes per directed token pair."""
    return (
        swaps.where(F.col("succeeded"))
        .groupBy(_date(), "from_id", "to_id")
        .agg(
            F.min("from_symbol").alias("from_symbol"),
            F.min("to_symbol").alias("to_symbol"),
            F.count(F.lit(1)).alias("swaps"),
            F.count_distinct("swapper").alias("swappers"),
            F.sum("from_amount").alias("from_volume"),
            F.sum("to_amount").alias("to_volume"),
        )
    )


def approx_fee_payers_daily(txs: DataFrame, transfers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct fee payers and transfer senders per day (HyperLogLog++, ``rsd`` error)."""
    payers = txs.groupBy(_date()).agg(F.approx_count_distinct("fee_payer", rsd).cast("double").alias("fee_payers"))
    senders = transfers.groupBy(_date()).agg(F.approx_count_distinct("sender", rsd).cast("double").alias("senders"))
    out = payers.join(senders, "block_date", "left")
    return out.select("block_date", "fee_payers", F.coalesce("senders", F.lit(0.0)).alias("senders"))


def fee_quantiles_daily(txs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th-percentile positive fee per day (rank error at most 1/accuracy)."""
    pos = txs.where(F.col("fee") > 0)
    q = F.percentile_approx(F.col("fee"), [0.5, 0.99], accuracy)
    return pos.groupBy(_date()).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "block_date",
        "n",
        F.col("q")[0].cast("decimal(38,6)").alias("fee_p50"),
        F.col("q")[1].cast("decimal(38,6)").alias("fee_p99"),
    )


def _sql():
    from chainlake.plans.blocks import DECODE_BLOCKS_SQL, FACT_BLOCKS_SQL

    interval = f"""
WITH b AS (SELECT block_id, block_timestamp FROM ({FACT_BLOCKS_SQL}) WHERE network = 'mainnet')
SELECT CAST(b.block_timestamp AS DATE) AS block_date, count(*) AS blocks,
       CAST(avg(epoch(b.block_timestamp) - epoch(p.block_timestamp)) AS DOUBLE) AS mean_interval,
       CAST(max(epoch(b.block_timestamp) - epoch(p.block_timestamp)) AS BIGINT) AS max_interval
FROM b LEFT JOIN b AS p ON p.block_id = b.block_id - 1
GROUP BY 1
"""
    return interval


# Check SQL (DuckDB): daily block production and intervals between consecutive heights.
BLOCK_INTERVAL_DAILY_SQL = _sql()


def _report_sql() -> dict:
    from chainlake.plans.blocks import FACT_BLOCK_SOLUTIONS_SQL, KEPT_BLOCKS_SQL
    from chainlake.plans.prices import DIM_LABELS_SQL
    from chainlake.plans.transactions import CALLS_SQL, FACT_TRANSACTIONS_CORE_SQL
    from chainlake.plans.transfers import NATIVE_TRANSFERS_SQL, TOKEN_TRANSFERS_SQL

    transfers = f"""SELECT * EXCLUDE (token_id), token_id AS token_address FROM (
      SELECT * FROM ({NATIVE_TRANSFERS_SQL}) UNION ALL SELECT * FROM ({TOKEN_TRANSFERS_SQL}))"""
    return {
        "top_fee_payers": f"""
SELECT CAST(row_number() OVER (ORDER BY total_fee DESC, fee_payer) AS INTEGER) AS rank, fee_payer, total_fee, transactions
FROM (SELECT fee_payer, CAST(sum(fee) AS DECIMAL(38,6)) AS total_fee, count(DISTINCT tx_id) AS transactions
      FROM ({FACT_TRANSACTIONS_CORE_SQL}) WHERE fee_payer IS NOT NULL GROUP BY fee_payer)
ORDER BY total_fee DESC, fee_payer LIMIT 100
""",
        "program_calls_daily": f"""
SELECT CAST(block_timestamp AS DATE) AS block_date, program_id, function, count(*) AS calls,
       count(*) FILTER (WHERE succeeded) AS succeeded, count(*) FILTER (WHERE NOT succeeded) AS failed,
       count(DISTINCT tx_id) AS transactions
FROM ({CALLS_SQL}) GROUP BY ALL
""",
        "validator_batches_daily": f"""
WITH kept AS ({KEPT_BLOCKS_SQL}),
r AS (SELECT block_id, to_timestamp(CAST(json_extract_string(block, '$.header.metadata.timestamp') AS BIGINT)) AS ts,
             unnest(json_keys(block, '$.authority.subdag.subdag')) AS round, block FROM kept),
b AS (SELECT block_id, ts, round,
             unnest(CAST(json_extract(block, '$.authority.subdag.subdag."' || round || '"') AS JSON[])) AS x FROM r)
SELECT CAST(ts AS DATE) AS block_date, json_extract_string(x, '$.batch_header.author') AS author, count(*) AS batches,
       count(DISTINCT block_id) AS blocks, count(DISTINCT round) AS rounds,
       CAST(coalesce(sum(json_array_length(x, '$.batch_header.transmission_ids')), 0) AS BIGINT) AS transmissions
FROM b GROUP BY ALL
""",
        "prover_rewards_daily": f"""
WITH s AS ({FACT_BLOCK_SOLUTIONS_SQL}), l AS ({DIM_LABELS_SQL})
SELECT CAST(s.block_timestamp AS DATE) AS block_date, s.address, count(*) AS solutions,
       CAST(sum(s.reward) AS DECIMAL(38,12)) AS reward,
       (SELECT min(address_name) FROM l WHERE l.address = s.address) AS address_name
FROM s GROUP BY ALL
""",
        "public_credit_flows": f"""
WITH t AS ({transfers}),
legs AS (SELECT receiver AS address, amount AS received, 0 AS sent FROM t
           WHERE is_native AND tx_succeeded AND amount IS NOT NULL AND receiver IS NOT NULL
         UNION ALL
         SELECT sender, 0, amount FROM t
           WHERE is_native AND tx_succeeded AND amount IS NOT NULL AND sender IS NOT NULL)
SELECT address, CAST(sum(received) AS DECIMAL(38,6)) AS received, CAST(sum(sent) AS DECIMAL(38,6)) AS sent,
       CAST(sum(received) - sum(sent) AS DECIMAL(38,6)) AS net, count(*) AS legs
FROM legs GROUP BY address
""",
        "labeled_transfers": f"""
WITH t AS ({transfers}), l AS ({DIM_LABELS_SQL}),
one AS (SELECT address, arg_min(address_name, (address_name, label_type, project_name)) AS name,
               arg_min(label_type, (address_name, label_type, project_name)) AS type
        FROM l GROUP BY address)
SELECT t.transition_id, t.block_timestamp, t.sender, t.receiver, t.amount, t.token_address,
       s.name AS sender_label, s.type AS sender_type, r.name AS receiver_label, r.type AS receiver_type
FROM t LEFT JOIN one s ON s.address = t.sender LEFT JOIN one r ON r.address = t.receiver
""",
        "fee_payer_tx_share_hourly": f"""
WITH f AS (SELECT date_trunc('hour', block_timestamp) AS h, fee_payer, tx_id FROM ({FACT_TRANSACTIONS_CORE_SQL})
           WHERE fee_payer IS NOT NULL),
per AS (SELECT h, fee_payer, count(DISTINCT tx_id) AS n FROM f GROUP BY ALL),
top AS (SELECT * FROM per QUALIFY row_number() OVER (PARTITION BY h ORDER BY n DESC, fee_payer) = 1),
tot AS (SELECT h, count(DISTINCT tx_id) AS transactions FROM f GROUP BY h)
SELECT tot.h AS block_timestamp_hour, transactions, top.fee_payer AS top_payer, top.n AS top_transactions,
       CAST(top.n AS DOUBLE) / transactions AS top_share
FROM tot JOIN top ON top.h = tot.h
""",
        "token_transfer_volume_daily_counts": f"""
SELECT CAST(block_timestamp AS DATE) AS block_date, token_address, count(*) AS transfers,
       CAST(sum(amount) AS DECIMAL(38,6)) AS volume, count(*) FILTER (WHERE amount IS NULL) AS private_transfers,
       count(DISTINCT sender) AS senders, count(DISTINCT receiver) AS receivers
FROM ({transfers}) WHERE tx_succeeded AND token_address IS NOT NULL GROUP BY ALL
""",
    }


# Check SQL (DuckDB) for the reports above, keyed by report name.
REPORT_SQL = _report_sql()


def _more_sql() -> dict:
    from chainlake.plans.blocks import DECODE_BLOCKS_SQL, FACT_BLOCKS_SQL, MAX_BLOCK_BY_DATE_SQL
    from chainlake.plans.prices import DIM_LABELS_SQL, EZ_PRICES_HOURLY_SQL
    from chainlake.plans.transactions import TRANSACTIONS_SQL
    from chainlake.plans.transfers import NATIVE_TRANSFERS_SQL, TOKEN_REGISTRATIONS_SQL, TOKEN_TRANSFERS_SQL

    transfers = f"""SELECT * EXCLUDE (token_id), token_id AS token_address FROM (
      SELECT * FROM ({NATIVE_TRANSFERS_SQL}) UNION ALL SELECT * FROM ({TOKEN_TRANSFERS_SQL}))"""
    dim_tokens = f"""SELECT * FROM ({TOKEN_REGISTRATIONS_SQL})
      QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY block_id_created DESC NULLS LAST,
                                 tx_id_created DESC NULLS LAST) = 1"""
    native_px = f"""SELECT hour, price FROM ({EZ_PRICES_HOURLY_SQL}) WHERE symbol = 'ALEO' AND token_address IS NULL"""
    return {
        "dim_token_registrations": dim_tokens,
        "token_transfer_volume_daily": f"""
SELECT CAST(block_timestamp AS DATE) AS block_date, token_address,
       (SELECT symbol FROM ({dim_tokens}) d WHERE d.token_id = t.token_address) AS symbol,
       count(*) AS transfers, CAST(sum(amount) AS DECIMAL(38,6)) AS volume,
       count(*) FILTER (WHERE amount IS NULL) AS private_transfers,
       count(DISTINCT sender) AS senders, count(DISTINCT receiver) AS receivers
FROM ({transfers}) t WHERE tx_succeeded AND token_address IS NOT NULL GROUP BY ALL
""",
        "daily_native_volume_usd": f"""
WITH px AS (SELECT hour, avg(price) AS price FROM ({native_px}) WHERE price IS NOT NULL GROUP BY hour),
t AS (SELECT * FROM ({transfers}) WHERE is_native AND tx_succeeded AND amount IS NOT NULL)
SELECT CAST(t.block_timestamp AS DATE) AS block_date, count(*) AS transfers, CAST(sum(amount) AS DECIMAL(38,6)) AS volume,
       round(coalesce(sum(CAST(amount AS DOUBLE) * px.price), 0), 2) AS volume_usd, count(*) FILTER (WHERE px.price IS NULL) AS unpriced
FROM t LEFT JOIN px ON px.hour = date_trunc('hour', t.block_timestamp) GROUP BY 1
""",
        "exchange_flows_daily": f"""
WITH cex AS (SELECT address, min(project_name) AS project FROM ({DIM_LABELS_SQL}) WHERE label_type = 'cex' GROUP BY address),
t AS (SELECT t.*, s.address AS sa, s.project AS sp, r.address AS ra, r.project AS rp
      FROM ({transfers}) t LEFT JOIN cex s ON s.address = t.sender LEFT JOIN cex r ON r.address = t.receiver
      WHERE is_native AND tx_succeeded AND amount IS NOT NULL),
flows AS (
  SELECT CAST(block_timestamp AS DATE) AS block_date, rp AS project_name, amount AS inflow, NULL AS outflow FROM t
  WHERE ra IS NOT NULL AND NOT (sa IS NOT NULL AND sp IS NOT DISTINCT FROM rp)
  UNION ALL
  SELECT CAST(block_timestamp AS DATE), sp, NULL, amount FROM t
  WHERE sa IS NOT NULL AND NOT (ra IS NOT NULL AND sp IS NOT DISTINCT FROM rp))
SELECT block_date, project_name, CAST(coalesce(sum(inflow), 0) AS DECIMAL(38,6)) AS inflow,
       CAST(coalesce(sum(outflow), 0) AS DECIMAL(38,6)) AS outflow
FROM flows GROUP BY ALL
""",
        "block_height_gaps": f"""
WITH b AS (SELECT block_id FROM ({DECODE_BLOCKS_SQL})
           WHERE CAST(block_timestamp AS DATE) <= CAST((SELECT max(inserted_timestamp) FROM block_feed) AS DATE) - 1),
p AS (SELECT block_id, lag(block_id) OVER (ORDER BY block_id) AS prev FROM b)
SELECT prev AS prev_block_id, block_id, block_id - prev - 1 AS gap FROM p WHERE prev IS NOT NULL AND block_id - prev <> 1
""",
        "duplicate_keys": f"""
SELECT network_id, block_id, count(*) AS n FROM ({DECODE_BLOCKS_SQL}) GROUP BY ALL HAVING count(*) > 1
""",
        "tx_count_gaps": f"""
WITH c AS (SELECT block_id AS b, count(DISTINCT tx_id) AS model_tx_count FROM ({TRANSACTIONS_SQL}) GROUP BY 1)
SELECT block_id, tx_count, model_tx_count FROM ({DECODE_BLOCKS_SQL}) d JOIN c ON c.b = d.block_id
WHERE model_tx_count <> tx_count
""",
        "recent_blocks_window": f"""
SELECT block_id, network, block_timestamp, block_hash, tx_count FROM ({FACT_BLOCKS_SQL})
WHERE CAST(block_timestamp AS DATE) >= (SELECT block_date FROM ({MAX_BLOCK_BY_DATE_SQL})
                                        ORDER BY block_date DESC LIMIT 1 OFFSET 2)
""",
    }


# Check SQL (DuckDB) for further reports and checks, keyed by query name.
MORE_SQL = _more_sql()


def deployments_daily(deployments: DataFrame) -> DataFrame:
    """Daily program deployments: all, distinct programs, first editions and upgrades."""
    return deployments.groupBy(F.to_date("deployment_block_timestamp").alias("block_date")).agg(
        F.count(F.lit(1)).alias("deployments"),
        F.count_distinct("program_id").alias("programs"),
        F.count_if(F.col("edition") == 0).alias("new_programs"),
        F.count_if(F.col("edition") > 0).alias("upgrades"),
    )


def _deployments_sql() -> str:
    from chainlake.plans.blocks import KEPT_BLOCKS_SQL

    return f"""
WITH kept AS ({KEPT_BLOCKS_SQL}),
e AS (SELECT to_timestamp(CAST(json_extract_string(block, '$.header.metadata.timestamp') AS BIGINT)) AS ts,
             unnest(CAST(json_extract(block, '$.transactions') AS JSON[])) AS e FROM kept),
d AS (SELECT ts, json_extract(e, '$.transaction.deployment') AS dep,
             regexp_extract(json_extract_string(e, '$.transaction.deployment.program'), 'program\\s+(\\S+);', 1) AS pid
      FROM e WHERE json_extract_string(e, '$.transaction.id') IS NOT NULL
        AND json_extract(e, '$.transaction.deployment') IS NOT NULL
        AND json_type(json_extract(e, '$.transaction.deployment')) <> 'NULL')
SELECT CAST(ts AS DATE) AS block_date, count(*) AS deployments,
       count(DISTINCT NULLIF(pid, '')) AS programs,
       count(*) FILTER (WHERE TRY_CAST(json_extract_string(dep, '$.edition') AS BIGINT) = 0) AS new_programs,
       count(*) FILTER (WHERE TRY_CAST(json_extract_string(dep, '$.edition') AS BIGINT) > 0) AS upgrades
FROM d GROUP BY 1
"""


# Check SQL (DuckDB): daily program deployments.
DEPLOYMENTS_DAILY_SQL = _deployments_sql()


def payer_retention_weekly(txs: DataFrame) -> DataFrame:
    """How many fee payers of each week's newcomers pay again in later weeks; weeks start on Monday.

    Each payer becomes one row with its set of weeks, so the payer with most transactions is
    no hot key and no week is looked up again.
    """
    week = F.to_date(F.date_trunc("week", "block_timestamp"))
    payers = txs.where(F.col("fee_payer").isNotNull() & F.col("block_timestamp").isNotNull())
    weeks = payers.groupBy("fee_payer").agg(F.collect_set(week).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("active_week"))
    counted = active.groupBy("cohort_week", "active_week").agg(F.count("*").alias("payers"))
    size = F.max(F.when(F.col("active_week") == F.col("cohort_week"), F.col("payers"))).over(Window.partitionBy("cohort_week"))
    return counted.withColumn("cohort_size", size).withColumn("retention", F.col("payers") / F.col("cohort_size"))


def solution_reward_share_daily(solutions: DataFrame) -> DataFrame:
    """Each prover's share of a day's puzzle rewards against its share of the submitted targets."""
    zero = F.lit(0)
    daily = solutions.groupBy(_date(), "address").agg(
        F.count("*").alias("solutions"),
        F.coalesce(F.sum("reward"), zero).cast("decimal(38,12)").alias("reward"),
        F.coalesce(F.sum("target"), zero).cast("decimal(38,0)").alias("target"),
    )
    day = Window.partitionBy("block_date")
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.nullif(F.sum(c).over(day).cast("double"), F.lit(0.0)))
    shared = daily.withColumns({"reward_share": share("reward"), "target_share": share("target")})
    return shared.withColumn("share_ratio", F.try_divide("reward_share", "target_share"))
