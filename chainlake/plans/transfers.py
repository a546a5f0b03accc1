"""Transfers of the native credit program and the token registry, and the token registry itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake import config
from chainlake.functions.chain import (
    arg,
    call_arguments,
    chain_integer,
    cut_at_u,
    input_value,
    last_output_value,
    scale_down,
)
from chainlake.functions.packed import packed_text
from chainlake.operators.dedup import latest_per_key

TRANSFER_COLUMNS = [
    "block_id", "block_timestamp", "tx_id", "transition_id", "index", "tx_succeeded",
    "transfer_type", "sender", "receiver", "amount", "is_native", "token_id",
]


def _by_function(positions: dict, slot: int, args: Column) -> Column:
    """Pick, per transfer function, the argument at that function's position for ``slot``."""
    expr = None
    for function, slots in positions.items():
        value = arg(args, slots[slot])
        cond = F.col("function") == function
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _transfer_calls(trf: DataFrame, program: str) -> DataFrame:
    return trf.where(
        (F.col("program_id") == program) & F.col("function").isin(*config.TRANSFER_FUNCTIONS)
    ).withColumn("__args", call_arguments(last_output_value(F.col("outputs_v"))))


def native_transfers(trf: DataFrame) -> DataFrame:
    """Native credit transfers: sender, receiver and amount in credits; failed calls flagged.

    Private parts are NULL.  Arguments come from the call's last output.
    """
    calls = _transfer_calls(trf, config.NATIVE_PROGRAM)
    args = F.col("__args")
    pos = config.NATIVE_POSITIONS
    amount = chain_integer(_by_function(pos, 2, args), "u64")
    return calls.select(
        "block_id",
        "block_timestamp",
        "tx_id",
        "transition_id",
        "index",
        F.col("succeeded").alias("tx_succeeded"),
        F.col("function").alias("transfer_type"),
        _by_function(pos, 0, args).alias("sender"),
        _by_function(pos, 1, args).alias("receiver"),
        scale_down(amount, 6, 6).alias("amount"),
        F.lit(True).alias("is_native"),
        F.lit(config.NATIVE_TOKEN_ID).alias("token_id"),
    )


def token_transfers(trf: DataFrame) -> DataFrame:
    """Token-registry transfers: token id, sender, receiver and amount.

    Amounts are u128 integers divided by 10^6 whatever the token's decimals; values over
    38 digits are NULL.
    """
    calls = _transfer_calls(trf, config.TOKEN_PROGRAM)
    args = F.col("__args")
    pos = config.TOKEN_POSITIONS
    amount = chain_integer(_by_function(pos, 3, args), "u128")
    return calls.select(
        "block_id",
        "block_timestamp",
        "tx_id",
        "transition_id",
        "index",
        F.col("succeeded").alias("tx_succeeded"),
        F.col("function").alias("transfer_type"),
        _by_function(pos, 1, args).alias("sender"),
        _by_function(pos, 2, args).alias("receiver"),
        scale_down(amount, 6, 6).alias("amount"),
        F.lit(False).alias("is_native"),
        _by_function(pos, 0, args).alias("token_id"),
    )


def fact_transfers(native: DataFrame, token: DataFrame) -> DataFrame:
    """One transfer ledger; ``token_id`` becomes ``token_address``."""
    cols = [
        "block_id", "block_timestamp", "tx_id", "tx_succeeded", "transition_id", "index",
        "transfer_type", "sender", "receiver", "amount", "is_native", "token_id",
    ]
    return (
        native.select(*cols)
        .unionByName(token.select(*cols))
        .withColumnRenamed("token_id", "token_address")
    )


def all_transfers(trf: DataFrame) -> DataFrame:
    """The transfer ledger decoded in one pass over the calls of both programs.

    Equal to ``fact_transfers(native_transfers(trf), token_transfers(trf))``, but each call
    is read once: the argument positions are chosen per (program, function).
    """
    calls = trf.where(
        F.col("program_id").isin(config.NATIVE_PROGRAM, config.TOKEN_PROGRAM)
        & F.col("function").isin(*config.TRANSFER_FUNCTIONS)
    ).withColumn("__args", call_arguments(last_output_value(F.col("outputs_v"))))
    args = F.col("__args")
    native = F.col("program_id") == config.NATIVE_PROGRAM
    npos, tpos = config.NATIVE_POSITIONS, config.TOKEN_POSITIONS
    amount = F.when(native, chain_integer(_by_function(npos, 2, args), "u64")).otherwise(
        chain_integer(_by_function(tpos, 3, args), "u128")
    )
    return calls.select(
        "block_id",
        "block_timestamp",
        "tx_id",
        F.col("succeeded").alias("tx_succeeded"),
        "transition_id",
        "index",
        F.col("function").alias("transfer_type"),
        F.when(native, _by_function(npos, 0, args)).otherwise(_by_function(tpos, 1, args)).alias("sender"),
        F.when(native, _by_function(npos, 1, args)).otherwise(_by_function(tpos, 2, args)).alias("receiver"),
        scale_down(amount, 6, 6).alias("amount"),
        native.alias("is_native"),
        F.when(native, F.lit(config.NATIVE_TOKEN_ID)).otherwise(_by_function(tpos, 0, args)).alias("token_address"),
    )


TOKEN_SCHEMA = T.StructType(
    [
        T.StructField("tx_id_created", T.StringType()),
        T.StructField("block_id_created", T.LongType()),
        T.StructField("block_timestamp_created", T.TimestampType()),
        T.StructField("token_id", T.StringType()),
        T.StructField("token_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("max_supply", T.StringType()),
        T.StructField("external_auth_required", T.BooleanType()),
        T.StructField("external_auth_party", T.StringType()),
        T.StructField("name_encoded", T.StringType()),
        T.StructField("symbol_encoded", T.StringType()),
    ]
)


def token_registrations(spark: SparkSession, trf: DataFrame) -> DataFrame:
    """Token registry from successful ``register_token`` calls, plus the native token.

    The first such call (lowest index) of each transaction counts.  Names and symbols are
    decoded from their packed integers; rows whose encoded symbol is NULL or 30 or more
    characters long are dropped.  Repeated token ids are kept.
    """
    calls = trf.where(
        (F.col("program_id") == config.TOKEN_PROGRAM)
        & (F.col("function") == "register_token")
        & F.col("succeeded")
    )
    first = latest_per_key(calls, ["tx_id"], ["index", "block_id", "transition_id"])
    rows = first.select(
        F.col("tx_id").alias("tx_id_created"),
        F.col("block_id").alias("block_id_created"),
        F.col("block_timestamp").alias("block_timestamp_created"),
        _input(0).alias("token_id"),
        cut_at_u(_input(1)).alias("name_encoded"),
        cut_at_u(_input(2)).alias("symbol_encoded"),
        cut_at_u(_input(3)).try_cast("int").alias("decimals"),
        cut_at_u(_input(4)).alias("max_supply"),
        _input(5).try_cast("boolean").alias("external_auth_required"),
        _input(6).alias("external_auth_party"),
    ).where(F.col("symbol_encoded").isNotNull() & (F.length("symbol_encoded") < 30))
    decoded = rows.withColumns(
        {"token_name": packed_text("name_encoded"), "symbol": packed_text("symbol_encoded")}
    ).select(*TOKEN_SCHEMA.names)
    native = spark.createDataFrame(
        [(None, None, None, config.NATIVE_TOKEN_ID, config.NATIVE_TOKEN_NAME,
          config.NATIVE_TOKEN_SYMBOL, config.NATIVE_TOKEN_DECIMALS, None, False, None, None, None)],
        TOKEN_SCHEMA,
    )
    return decoded.unionByName(native)


def dim_token_registrations(tokens: DataFrame) -> DataFrame:
    """One row per token id: the latest registration (greatest block, then tx id).

    The native row, which has no block, survives only when no registration shares its id.
    """
    return latest_per_key(
        tokens,
        ["token_id"],
        [F.col("block_id_created").desc_nulls_last(), F.col("tx_id_created").desc_nulls_last()],
    )


def _input(position: int) -> Column:
    """``value`` of a call input at a 0-based position."""
    return input_value(F.col("inputs_v"), position)


def _transfers_sql(program: str, positions: dict, suffix: str, native: bool) -> str:
    from chainlake.plans.transactions import ARGUMENTS_SQL, CALLS_SQL

    def pick(slot: int) -> str:
        cases = " ".join(
            f"WHEN '{fn}' THEN args[{p[slot] + 1}]" for fn, p in positions.items() if p[slot] is not None
        )
        return f"CASE function {cases} END"

    slots = (0, 1, 2) if native else (1, 2, 3)
    amount = (
        f"CASE WHEN regexp_matches(regexp_replace({pick(slots[2])}, '{suffix}$', ''), '^-?[0-9]{{1,38}}$') "
        f"THEN CAST(CAST(regexp_replace({pick(slots[2])}, '{suffix}$', '') AS DECIMAL(38,0)) / 1000000 AS DECIMAL(38,6)) END"
    )
    token = f"'{config.NATIVE_TOKEN_ID}'" if native else pick(0)
    fns = ", ".join(f"'{f}'" for f in config.TRANSFER_FUNCTIONS)
    return f"""
WITH calls AS ({CALLS_SQL}),
c AS (SELECT *, {ARGUMENTS_SQL.format(v="json_extract_string(t, '$.outputs[#-1].value')")} AS args
      FROM calls WHERE program_id = '{program}' AND function IN ({fns}))
SELECT block_id, block_timestamp, tx_id, transition_id, "index", succeeded AS tx_succeeded, function AS transfer_type,
       {pick(slots[0])} AS sender, {pick(slots[1])} AS receiver, {amount} AS amount,
       {'TRUE' if native else 'FALSE'} AS is_native, {token} AS token_id
FROM c
"""


# Check SQL (DuckDB): native and registry transfers decoded from call arguments.
NATIVE_TRANSFERS_SQL = _transfers_sql(config.NATIVE_PROGRAM, config.NATIVE_POSITIONS, "u64", True)
TOKEN_TRANSFERS_SQL = _transfers_sql(config.TOKEN_PROGRAM, config.TOKEN_POSITIONS, "u128", False)


def _packed_sql(col: str) -> str:
    h = f"hex(TRY_CAST({col} AS UHUGEINT))"
    even = f"CASE WHEN length({h}) % 2 = 1 THEN '0' || {h} ELSE {h} END"
    return f"CASE WHEN regexp_matches({col}, '^[0-9]{{1,39}}$') THEN try(decode(unhex({even}))) END"


def _input_sql(i: int) -> str:
    return f"json_extract_string(t, '$.inputs[{i}].value')"


def _tokens_sql() -> str:
    from chainlake.plans.transactions import CALLS_SQL

    return f"""
WITH calls AS ({CALLS_SQL}),
reg AS (SELECT * FROM calls
        WHERE program_id = '{config.TOKEN_PROGRAM}' AND function = 'register_token' AND succeeded
        QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY "index", block_id, transition_id) = 1),
r AS (SELECT tx_id AS tx_id_created, block_id AS block_id_created, block_timestamp AS block_timestamp_created,
             {_input_sql(0)} AS token_id, split_part({_input_sql(1)}, 'u', 1) AS name_encoded, split_part({_input_sql(2)}, 'u', 1) AS symbol_encoded,
             TRY_CAST(split_part({_input_sql(3)}, 'u', 1) AS INTEGER) AS decimals, split_part({_input_sql(4)}, 'u', 1) AS max_supply,
             TRY_CAST({_input_sql(5)} AS BOOLEAN) AS external_auth_required, {_input_sql(6)} AS external_auth_party
      FROM reg)
SELECT tx_id_created, block_id_created, block_timestamp_created, token_id, {_packed_sql('name_encoded')} AS token_name,
       {_packed_sql('symbol_encoded')} AS symbol, decimals, max_supply, external_auth_required, external_auth_party,
       name_encoded, symbol_encoded
FROM r WHERE symbol_encoded IS NOT NULL AND length(symbol_encoded) < 30
UNION ALL
SELECT NULL, NULL, NULL, '{config.NATIVE_TOKEN_ID}', '{config.NATIVE_TOKEN_NAME}', '{config.NATIVE_TOKEN_SYMBOL}',
       {config.NATIVE_TOKEN_DECIMALS}, NULL, FALSE, NULL, NULL, NULL
"""


# Check SQL (DuckDB): the token registry, names decoded through 128-bit unsigned integers.
TOKEN_REGISTRATIONS_SQL = _tokens_sql()
