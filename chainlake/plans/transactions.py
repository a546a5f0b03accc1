"""Transactions, program calls (transitions), fees and deployed programs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake import config
from chainlake.functions.chain import (
    call_arguments,
    chain_integer,
    json_text,
    last_output_value,
    scale_down,
    vget,
)

PROGRAM_PATTERN = r"program\s+(\S+);"

TRANSACTION_COLUMNS = [
    "block_id", "block_timestamp", "tx_id", "index", "status", "tx_type", "fee_msg", "execution_msg",
    "deployment_msg", "owner_msg", "finalize_msg", "rejected_msg", "program_id", "transition_count",
]
FEE_COLUMNS = [
    "block_id", "block_timestamp", "tx_id", "transition_id", "program_id", "function", "fee_raw", "fee",
    "fee_payer", "succeeded",
]
CALL_COLUMNS = [
    "block_id", "block_timestamp", "tx_id", "index", "transition_id", "succeeded", "type", "program_id",
    "function", "inputs", "outputs",
]


def transactions_frame(kept: DataFrame) -> DataFrame:
    """One row per transaction element with a non-NULL id, message variants kept for children."""
    elems = kept.select(
        "block_id", "block_timestamp", F.explode(vget("block", "$.transactions", "array<variant>")).alias("e")
    )
    tx = "$.transaction"
    rows = elems.select(
        "block_id",
        "block_timestamp",
        vget("e", f"{tx}.id", "string").alias("tx_id"),
        vget("e", "$.index", "bigint").alias("index"),
        vget("e", "$.status", "string").alias("status"),
        vget("e", "$.type", "string").alias("tx_type"),
        vget("e", f"{tx}.fee").alias("fee_v"),
        vget("e", f"{tx}.execution").alias("execution_v"),
        vget("e", f"{tx}.deployment").alias("deployment_v"),
        vget("e", f"{tx}.owner").alias("owner_v"),
        vget("e", "$.finalize").alias("finalize_v"),
        vget("e", "$.rejected").alias("rejected_v"),
    ).where(F.col("tx_id").isNotNull())
    source = vget("deployment_v", "$.program", "string")
    program_id = F.when(source.rlike(PROGRAM_PATTERN), F.regexp_extract(source, PROGRAM_PATTERN, 1))
    count = F.coalesce(
        F.array_size(vget("execution_v", "$.transitions", "array<variant>")),
        F.array_size(vget("rejected_v", "$.execution.transitions", "array<variant>")),
    ).cast("bigint")
    return rows.withColumns({"program_id": program_id, "transition_count": count})


def decode_transactions(txf: DataFrame, *more: str | Column) -> DataFrame:
    """Transactions with status, type, message payloads as JSON, deployed program and call count, and ``more`` columns."""
    return txf.select(
        "block_id",
        "block_timestamp",
        "tx_id",
        "index",
        "status",
        "tx_type",
        json_text(F.col("fee_v")).alias("fee_msg"),
        json_text(F.col("execution_v")).alias("execution_msg"),
        json_text(F.col("deployment_v")).alias("deployment_msg"),
        json_text(F.col("owner_v")).alias("owner_msg"),
        json_text(F.col("finalize_v")).alias("finalize_msg"),
        json_text(F.col("rejected_v")).alias("rejected_msg"),
        "program_id",
        "transition_count",
        *more,
    )


def transitions_frame(txf: DataFrame) -> DataFrame:
    """One row per program call of accepted (succeeded) and rejected (failed) executions.

    ``index`` is the 0-based position in its array.  Inputs and outputs stay variant
    arrays (``inputs_v``, ``outputs_v``) for the decoders; fee calls are not included.
    """
    base = ["block_id", "block_timestamp", "tx_id"]
    accepted = txf.select(
        *base,
        F.posexplode(vget("execution_v", "$.transitions", "array<variant>")).alias("index", "t"),
    ).withColumn("succeeded", F.lit(True))
    rejected = txf.select(
        *base,
        F.posexplode(vget("rejected_v", "$.execution.transitions", "array<variant>")).alias("index", "t"),
    ).withColumn("succeeded", F.lit(False))
    calls = accepted.unionByName(rejected)
    return calls.select(
        *base,
        F.col("index").cast("bigint").alias("index"),
        vget("t", "$.id", "string").alias("transition_id"),
        "succeeded",
        F.lit("execution").alias("type"),
        vget("t", "$.program", "string").alias("program_id"),
        vget("t", "$.function", "string").alias("function"),
        vget("t", "$.inputs", "array<variant>").alias("inputs_v"),
        vget("t", "$.outputs", "array<variant>").alias("outputs_v"),
    )


def fact_transitions(trf: DataFrame) -> DataFrame:
    """Published program calls with inputs and outputs as JSON arrays."""
    return trf.select(
        "block_id",
        "block_timestamp",
        "tx_id",
        "index",
        "transition_id",
        "succeeded",
        "type",
        "program_id",
        "function",
        F.when(F.col("inputs_v").isNotNull(), F.to_json("inputs_v")).alias("inputs"),
        F.when(F.col("outputs_v").isNotNull(), F.to_json("outputs_v")).alias("outputs"),
    )


def _fee_and_payer() -> tuple[Column, Column]:
    """Raw fee and payer of a transaction's fee call, decoded from the call's own arrays; no regrouping."""
    t = vget("fee_v", "$.transition")
    inputs = vget(t, "$.inputs", "array<variant>")
    public = F.filter(
        inputs,
        lambda x: (vget(x, "$.type", "string") == "public") & vget(x, "$.value", "string").endswith("u64"),
    )
    amounts = F.transform(public, lambda x: chain_integer(vget(x, "$.value", "string"), "u64"))
    zero = F.lit(0).cast("decimal(38,0)")
    fee_raw = F.when(F.array_size(public) > 0, F.aggregate(amounts, zero, lambda a, b: a + b))
    payer = F.get(call_arguments(last_output_value(vget(t, "$.outputs", "array<variant>"))), 0)
    return fee_raw.cast("decimal(38,0)"), payer


def transaction_fees(txf: DataFrame) -> DataFrame:
    """Fee of each transaction with a fee call: summed public u64 inputs, in credits, and the payer."""
    t = vget("fee_v", "$.transition")
    fee_raw, payer = _fee_and_payer()
    fees = txf.where(F.col("fee_v").isNotNull() & ~F.is_variant_null("fee_v")).select(
        "block_id",
        "block_timestamp",
        "tx_id",
        vget(t, "$.id", "string").alias("transition_id"),
        vget(t, "$.program", "string").alias("program_id"),
        vget(t, "$.function", "string").alias("function"),
        fee_raw.alias("fee_raw"),
        payer.alias("fee_payer"),
        F.lit(True).alias("succeeded"),
    )
    return fees.select(
        "block_id", "block_timestamp", "tx_id", "transition_id", "program_id", "function",
        "fee_raw", scale_down(F.col("fee_raw"), 6, 6).alias("fee"), "fee_payer", "succeeded",
    )


def fact_transactions(transactions: DataFrame, fees: DataFrame) -> DataFrame:
    """Transactions left-joined to fees on tx id and UTC block date.

    ``tx_succeeded`` is ``status = 'accepted'`` (false for NULL); a missing call count or
    fee becomes 0.  Each transaction pairs with every fee row of its id and date.
    """
    tx = transactions.withColumn("__date", F.to_date("block_timestamp"))
    fee = fees.select(
        F.col("tx_id").alias("__fee_tx"),
        F.to_date("block_timestamp").alias("__fee_date"),
        "fee_raw",
        "fee",
        "fee_payer",
    )
    joined = tx.join(
        fee, (tx["tx_id"] == fee["__fee_tx"]) & (tx["__date"] == fee["__fee_date"]), "left"
    )
    return _facts(joined)


def fact_transactions_of_blocks(txf: DataFrame) -> DataFrame:
    """``fact_transactions`` of transactions whose id occurs once: each can only meet its own fee, so nothing is joined."""
    fee_raw, payer = _fee_and_payer()
    dated = F.col("block_timestamp").isNotNull()
    own = txf.withColumns({"fee_raw": F.when(dated, fee_raw), "fee_payer": F.when(dated, payer)})
    return _facts(decode_transactions(own, "fee_raw", scale_down(F.col("fee_raw"), 6, 6).alias("fee"), "fee_payer"))


def _facts(joined: DataFrame) -> DataFrame:
    """Published columns of transactions with their fees."""
    return joined.select(
        "block_id",
        "block_timestamp",
        "tx_id",
        "index",
        F.coalesce(F.col("status") == "accepted", F.lit(False)).alias("tx_succeeded"),
        "tx_type",
        "fee_msg",
        "execution_msg",
        "deployment_msg",
        "owner_msg",
        "finalize_msg",
        "rejected_msg",
        F.coalesce("transition_count", F.lit(0).cast("bigint")).alias("transition_count"),
        F.coalesce("fee_raw", F.lit(0).cast("decimal(38,0)")).alias("fee_raw"),
        F.coalesce("fee", F.lit(0).cast("decimal(38,6)")).alias("fee"),
        "fee_payer",
    )


def program_deployments(txf: DataFrame) -> DataFrame:
    """Deployed programs: id, edition, source text and verifying keys, with the deploying block."""
    dep = F.col("deployment_v")
    return txf.where(dep.isNotNull() & ~F.is_variant_null(dep)).select(
        F.col("block_id").alias("deployment_block_id"),
        F.col("block_timestamp").alias("deployment_block_timestamp"),
        "tx_id",
        "program_id",
        vget(dep, "$.edition", "bigint").alias("edition"),
        vget(dep, "$.program", "string").alias("program"),
        json_text(vget(dep, "$.verifying_keys")).alias("verifying_keys"),
    )


# Stand-in for the genesis program's source when the caller supplies none: its header line.
DEFAULT_GENESIS_SOURCE = "program credits.aleo;"


DEPLOYMENT_SCHEMA = T.StructType(
    [
        T.StructField("deployment_block_id", T.LongType()),
        T.StructField("deployment_block_timestamp", T.TimestampType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("program_id", T.StringType()),
        T.StructField("edition", T.LongType()),
        T.StructField("program", T.StringType()),
        T.StructField("verifying_keys", T.StringType()),
    ]
)


def dim_programs(
    spark: SparkSession, deployments: DataFrame, genesis_source: str = DEFAULT_GENESIS_SOURCE
) -> DataFrame:
    """Every deployed program plus the built-in genesis program (block 0, edition 0)."""
    schema = T.StructType(
        [
            T.StructField("deployment_block_id", T.LongType()),
            T.StructField("deployment_block_timestamp", T.TimestampType()),
            T.StructField("program_id", T.StringType()),
            T.StructField("edition", T.LongType()),
            T.StructField("program", T.StringType()),
            T.StructField("verifying_keys", T.StringType()),
        ]
    )
    genesis = spark.createDataFrame(
        [(0, None, config.GENESIS_PROGRAM_ID, 0, genesis_source, None)], schema
    ).withColumn("deployment_block_timestamp", F.to_timestamp(F.lit(config.GENESIS_TIMESTAMP)))
    return deployments.select(*schema.names).unionByName(genesis)


def _sql():
    from chainlake.plans.blocks import KEPT_BLOCKS_SQL

    txs = f"""
WITH kept AS ({KEPT_BLOCKS_SQL}),
elems AS (
  SELECT block_id,
         to_timestamp(CAST(json_extract_string(block, '$.header.metadata.timestamp') AS BIGINT)) AS block_timestamp,
         unnest(CAST(json_extract(block, '$.transactions') AS JSON[])) AS e
  FROM kept
)
SELECT block_id, block_timestamp, json_extract_string(e, '$.transaction.id') AS tx_id,
       TRY_CAST(json_extract_string(e, '$.index') AS BIGINT) AS "index",
       json_extract_string(e, '$.status') AS status, json_extract_string(e, '$.type') AS tx_type,
       json_extract(e, '$.transaction.fee') AS fee, json_extract(e, '$.transaction.execution') AS execution,
       json_extract(e, '$.rejected') AS rejected
FROM elems WHERE json_extract_string(e, '$.transaction.id') IS NOT NULL
"""
    args = """CASE WHEN regexp_matches({v}, '(?si)arguments:\\s*\\[(.*?)\\]') THEN
  string_split(regexp_replace(regexp_replace(regexp_replace(
    regexp_extract({v}, '(?si)arguments:\\s*\\[(.*?)\\]', 1), '\\s', '', 'g'), '[\\[\\]]', '', 'g'), 'u64$', ''), ',')
END"""
    fees = f"""
WITH txs AS ({txs}),
f AS (SELECT *, json_extract(fee, '$.transition') AS t FROM txs WHERE fee IS NOT NULL AND json_type(fee) <> 'NULL'),
pub AS (
  SELECT tx_id, block_id, sum(TRY_CAST(regexp_replace(v, 'u64$', '') AS DECIMAL(38,0))) AS fee_raw
  FROM (SELECT tx_id, block_id, json_extract_string(i, '$.type') AS ty, json_extract_string(i, '$.value') AS v
        FROM (SELECT tx_id, block_id, unnest(CAST(json_extract(t, '$.inputs') AS JSON[])) AS i FROM f))
  WHERE ty = 'public' AND v LIKE '%u64'
  GROUP BY tx_id, block_id
),
last_out AS (
  SELECT tx_id, block_id, json_extract_string(t, '$.outputs[#-1].value') AS v FROM f
)
SELECT DISTINCT f.block_id, f.block_timestamp, f.tx_id, json_extract_string(t, '$.id') AS transition_id,
       json_extract_string(t, '$.program') AS program_id, json_extract_string(t, '$.function') AS function,
       pub.fee_raw, CAST(pub.fee_raw / 1000000 AS DECIMAL(38,6)) AS fee,
       ({args.format(v='last_out.v')})[1] AS fee_payer, TRUE AS succeeded
FROM f LEFT JOIN pub ON pub.tx_id = f.tx_id AND pub.block_id = f.block_id
LEFT JOIN last_out ON last_out.tx_id = f.tx_id AND last_out.block_id = f.block_id
"""
    calls = f"""
WITH txs AS ({txs}),
acc AS (SELECT block_id, block_timestamp, tx_id, TRUE AS succeeded,
               unnest(CAST(json_extract(execution, '$.transitions') AS JSON[])) AS t,
               generate_subscripts(CAST(json_extract(execution, '$.transitions') AS JSON[]), 1) - 1 AS "index"
        FROM txs),
rej AS (SELECT block_id, block_timestamp, tx_id, FALSE AS succeeded,
               unnest(CAST(json_extract(rejected, '$.execution.transitions') AS JSON[])) AS t,
               generate_subscripts(CAST(json_extract(rejected, '$.execution.transitions') AS JSON[]), 1) - 1 AS "index"
        FROM txs)
SELECT block_id, block_timestamp, tx_id, CAST("index" AS BIGINT) AS "index", json_extract_string(t, '$.id') AS transition_id,
       succeeded, 'execution' AS type, json_extract_string(t, '$.program') AS program_id,
       json_extract_string(t, '$.function') AS function, t
FROM (SELECT * FROM acc UNION ALL SELECT * FROM rej)
"""
    return txs, fees, calls, args


TRANSACTIONS_SQL, TRANSACTION_FEES_SQL, CALLS_SQL, ARGUMENTS_SQL = _sql()

# Check SQL (DuckDB): the transaction fact table without its message columns.
FACT_TRANSACTIONS_CORE_SQL = f"""
WITH txs AS ({TRANSACTIONS_SQL}), fees AS ({TRANSACTION_FEES_SQL})
SELECT txs.block_id, txs.block_timestamp, txs.tx_id, txs."index", coalesce(txs.status = 'accepted', FALSE) AS tx_succeeded,
       coalesce(fees.fee, 0) AS fee, fees.fee_payer
FROM txs LEFT JOIN fees ON fees.tx_id = txs.tx_id
     AND CAST(fees.block_timestamp AS DATE) = CAST(txs.block_timestamp AS DATE)
"""
