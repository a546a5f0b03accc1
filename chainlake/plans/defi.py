"""Exchange activity: swaps and liquidity-pool actions paired with compliance reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake import config
from chainlake.functions.chain import chain_integer, cut_at_u, input_value
from chainlake.operators.dedup import latest_per_key

SWAP_COLUMNS = [
    "block_id", "block_timestamp", "tx_id", "succeeded", "swapper", "from_amount_unadj",
    "from_amount", "from_symbol", "from_id", "to_amount_unadj", "to_amount", "to_symbol",
    "to_id", "root_action",
]
LIQUIDITY_COLUMNS = [
    "block_id", "block_timestamp", "tx_id", "succeeded", "root_action", "liquidity_action",
    "liquidity_provider", "token1_id", "token1_symbol", "token1_amount_unadj", "token1_amount",
    "token2_id", "token2_symbol", "token2_amount_unadj", "token2_amount",
]


def _exchange_calls(trf: DataFrame) -> DataFrame:
    return trf.where(F.lower("program_id").startswith(config.EXCHANGE_PROGRAM_PREFIX))


def _root_action() -> Column:
    return F.concat(F.col("program_id"), F.lit("/"), F.col("function"))


def _lookup(df: DataFrame, tokens: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Left-join a token's symbol and decimals by id; each matching registration gives a row."""
    dim = tokens.select(
        F.col("token_id").alias(f"__{prefix}_tid"),
        F.col("symbol").alias(f"{prefix}_symbol"),
        F.col("decimals").alias(f"__{prefix}_decimals"),
    )
    return df.join(dim, df[id_col] == dim[f"__{prefix}_tid"], "left").drop(f"__{prefix}_tid")


def _scaled(unadj: str, decimals: str) -> Column:
    return (F.col(unadj).cast("double") / F.pow(F.lit(10.0), F.col(decimals))).alias(
        unadj.replace("_unadj", "")
    )


def swaps_frame(trf: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each compliance report paired with its transaction's last swap call (``report_index`` kept)."""
    calls = _exchange_calls(trf)
    roots = (
        calls.where(F.lower("function").contains("swap"))
        .groupBy("tx_id")
        .agg(F.max(F.struct("index", _root_action().alias("root_action"))).alias("__root"))
        .select("tx_id", F.col("__root.root_action").alias("root_action"))
    )
    reports = calls.where(
        (F.col("program_id") == config.EXCHANGE_REPORT_PROGRAM)
        & (F.col("function") == config.EXCHANGE_REPORT_FUNCTION)
    )
    paired = reports.join(roots, "tx_id").select(
        "block_id",
        "block_timestamp",
        "tx_id",
        F.col("index").alias("report_index"),
        "succeeded",
        F.replace(_input(0), F.lit("field"), F.lit("")).alias("swapper"),
        _input(2).alias("from_id"),
        _input(3).alias("to_id"),
        F.replace(_input(4), F.lit("u128"), F.lit("")).try_cast("double").alias("from_amount_unadj"),
        F.replace(_input(5), F.lit("u128"), F.lit("")).try_cast("double").alias("to_amount_unadj"),
        "root_action",
    )
    looked = _lookup(_lookup(paired, tokens, "from_id", "from"), tokens, "to_id", "to")
    return looked.select(
        *[c for c in looked.columns if not c.startswith("__")],
        _scaled("from_amount_unadj", "__from_decimals"),
        _scaled("to_amount_unadj", "__to_decimals"),
    ).select(*SWAP_COLUMNS, "report_index")


def arcane_swaps(swaps: DataFrame) -> DataFrame:
    """Exchange swaps with token symbols and decimal-scaled amounts."""
    return swaps.select(*SWAP_COLUMNS)


def fact_swaps(swaps: DataFrame, platform: str = config.EXCHANGE_PLATFORM) -> DataFrame:
    """Swaps tagged with the platform, one row per (tx, platform, swapper).

    Among rows sharing that key the lowest report index wins, then the lowest from-token
    id, then the smallest symbols.
    """
    tagged = swaps.withColumn("platform", F.lit(platform))
    best = latest_per_key(
        tagged,
        ["tx_id", "platform", "swapper"],
        ["report_index", "from_id", "from_symbol", "to_symbol"],
    )
    return best.select(*SWAP_COLUMNS, "platform")


def swap_candles_hourly(swaps: DataFrame, transactions: DataFrame) -> DataFrame:
    """Hourly price candles per token pair; both directions of a pair form one series.

    The price is in quote tokens for one base token, the one with the smaller id.  Swaps
    follow each other by block, place of their transaction in it, transaction id and swapper.
    """
    usable = F.col("succeeded") & (F.col("from_id") != F.col("to_id")) & (F.col("from_amount") > 0) & (F.col("to_amount") > 0)
    swaps = swaps.where(usable)
    keys = swaps.select("block_id", "tx_id").distinct()
    places = transactions.select("block_id", "tx_id", "index").join(keys, ["block_id", "tx_id"], "left_semi")
    places = places.groupBy("block_id", "tx_id").agg(F.min("index").alias("place"))
    forward = F.col("from_id") < F.col("to_id")
    side = lambda first, second: F.when(forward, F.col(first)).otherwise(F.col(second))
    priced = swaps.join(places, ["block_id", "tx_id"], "left").select(
        F.date_trunc("hour", "block_timestamp").alias("hour"),
        side("from_id", "to_id").alias("base_id"),
        side("to_id", "from_id").alias("quote_id"),
        side("from_amount", "to_amount").alias("base"),
        side("to_amount", "from_amount").alias("quote"),
        F.struct("block_id", "place", "tx_id", F.col("swapper").isNull(), "swapper").alias("order"),
    ).withColumn("price", F.col("quote") / F.col("base"))
    return priced.groupBy("hour", "base_id", "quote_id").agg(
        F.min_by("price", "order").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "order").alias("close"),
        F.sum("base").alias("base_volume"),
        F.sum("quote").alias("quote_volume"),
        F.count("*").alias("swaps"),
    )


def liquidity_actions(trf: DataFrame, tokens: DataFrame) -> DataFrame:
    """Liquidity adds and removes paired with their reports, one row per transaction.

    The root is the smallest ``program/function`` among the transaction's liquidity calls;
    the report with the lowest index wins, then the smallest token symbols.  Choosing the
    root first keeps the pairing linear in the number of reports.
    """
    calls = _exchange_calls(trf).where(~F.lower("function").contains("credits"))
    fn = F.lower("function")
    roots = (
        calls.where(fn.contains("liq"))
        .select(
            "tx_id",
            _root_action().alias("root_action"),
            F.when(fn.contains("add"), "Add").when(fn.contains("remove"), "Remove").otherwise("OTHER").alias(
                "liquidity_action"
            ),
        )
        .groupBy("tx_id")
        .agg(F.min(F.struct("root_action", "liquidity_action")).alias("__root"))
        .select("tx_id", "__root.root_action", "__root.liquidity_action")
    )
    reports = calls.where(F.col("function") == config.EXCHANGE_REPORT_FUNCTION)
    paired = reports.join(roots, "tx_id").select(
        "block_id",
        "block_timestamp",
        "tx_id",
        F.col("index").alias("__report_index"),
        "succeeded",
        "root_action",
        "liquidity_action",
        _input(1).alias("liquidity_provider"),
        _input(2).alias("token1_id"),
        _input(3).alias("token2_id"),
        chain_integer(cut_at_u(_input(4))).alias("token1_amount_unadj"),
        chain_integer(cut_at_u(_input(5))).alias("token2_amount_unadj"),
    )
    looked = _lookup(_lookup(paired, tokens, "token1_id", "token1"), tokens, "token2_id", "token2")
    scaled = looked.withColumns(
        {
            "token1_amount": F.col("token1_amount_unadj").cast("double")
            / F.pow(F.lit(10.0), F.col("__token1_decimals")),
            "token2_amount": F.col("token2_amount_unadj").cast("double")
            / F.pow(F.lit(10.0), F.col("__token2_decimals")),
        }
    ).drop("__token1_decimals", "__token2_decimals")
    best = latest_per_key(scaled, ["tx_id"], ["__report_index", "token1_symbol", "token2_symbol"])
    return best.select(*LIQUIDITY_COLUMNS)


def fact_liquidity_pool_actions(actions: DataFrame, protocol: str = config.EXCHANGE_PLATFORM) -> DataFrame:
    """Liquidity actions tagged with the protocol."""
    return actions.select(*LIQUIDITY_COLUMNS, F.lit(protocol).alias("liquidity_pool_protocol"))


def _input(position: int) -> Column:
    """``value`` of a call input at a 0-based position."""
    return input_value(F.col("inputs_v"), position)


def _defi_sql() -> tuple[str, str, str, str]:
    from chainlake.plans.transactions import CALLS_SQL
    from chainlake.plans.transfers import TOKEN_REGISTRATIONS_SQL

    def v(i: int) -> str:
        return f"json_extract_string(t, '$.inputs[{i}].value')"

    swaps = f"""
WITH calls AS ({CALLS_SQL}), tokens AS ({TOKEN_REGISTRATIONS_SQL}),
arcn AS (SELECT *, program_id || '/' || function AS action FROM calls WHERE lower(program_id) LIKE 'arcn%'),
roots AS (SELECT tx_id, arg_max(action, ("index", action)) AS root_action FROM arcn
          WHERE lower(function) LIKE '%swap%' GROUP BY tx_id),
p AS (SELECT r.block_id, r.block_timestamp, r.tx_id, r.succeeded, r."index" AS report_index,
             replace({v(0)}, 'field', '') AS swapper, {v(2)} AS from_id, {v(3)} AS to_id,
             TRY_CAST(replace({v(4)}, 'u128', '') AS DOUBLE) AS from_amount_unadj,
             TRY_CAST(replace({v(5)}, 'u128', '') AS DOUBLE) AS to_amount_unadj, roots.root_action
      FROM arcn r JOIN roots ON roots.tx_id = r.tx_id
      WHERE r.program_id = '{config.EXCHANGE_REPORT_PROGRAM}' AND r.function = '{config.EXCHANGE_REPORT_FUNCTION}')
SELECT p.block_id, p.block_timestamp, p.tx_id, p.succeeded, p.swapper, p.from_amount_unadj,
       p.from_amount_unadj / pow(10, f.decimals) AS from_amount, f.symbol AS from_symbol, p.from_id,
       p.to_amount_unadj, p.to_amount_unadj / pow(10, o.decimals) AS to_amount, o.symbol AS to_symbol, p.to_id,
       p.root_action, p.report_index
FROM p LEFT JOIN tokens f ON f.token_id = p.from_id LEFT JOIN tokens o ON o.token_id = p.to_id
"""
    arcane = f"SELECT * EXCLUDE (report_index) FROM ({swaps})"
    fact = f"""
SELECT * EXCLUDE (report_index), '{config.EXCHANGE_PLATFORM}' AS platform FROM ({swaps})
QUALIFY row_number() OVER (PARTITION BY tx_id, swapper
                           ORDER BY report_index, from_id, from_symbol, to_symbol) = 1
"""
    liquidity = f"""
WITH calls AS ({CALLS_SQL}), tokens AS ({TOKEN_REGISTRATIONS_SQL}),
arcn AS (SELECT *, program_id || '/' || function AS action FROM calls
         WHERE lower(program_id) LIKE 'arcn%' AND lower(function) NOT LIKE '%credits%'),
roots AS (SELECT tx_id, min(action) AS root_action,
                 arg_min(CASE WHEN lower(function) LIKE '%add%' THEN 'Add'
                              WHEN lower(function) LIKE '%remove%' THEN 'Remove' ELSE 'OTHER' END, action)
                   AS liquidity_action
          FROM arcn WHERE lower(function) LIKE '%liq%' GROUP BY tx_id),
p AS (SELECT r.block_id, r.block_timestamp, r.tx_id, r.succeeded, r."index" AS report_index, roots.root_action,
             roots.liquidity_action, {v(1)} AS liquidity_provider, {v(2)} AS token1_id, {v(3)} AS token2_id,
             TRY_CAST(split_part({v(4)}, 'u', 1) AS DECIMAL(38,0)) AS token1_amount_unadj,
             TRY_CAST(split_part({v(5)}, 'u', 1) AS DECIMAL(38,0)) AS token2_amount_unadj
      FROM arcn r JOIN roots ON roots.tx_id = r.tx_id WHERE r.function = '{config.EXCHANGE_REPORT_FUNCTION}')
SELECT p.block_id, p.block_timestamp, p.tx_id, p.succeeded, p.root_action, p.liquidity_action, p.liquidity_provider,
       p.token1_id, a.symbol AS token1_symbol, p.token1_amount_unadj,
       CAST(p.token1_amount_unadj AS DOUBLE) / pow(10, a.decimals) AS token1_amount,
       p.token2_id, b.symbol AS token2_symbol, p.token2_amount_unadj,
       CAST(p.token2_amount_unadj AS DOUBLE) / pow(10, b.decimals) AS token2_amount
FROM p LEFT JOIN tokens a ON a.token_id = p.token1_id LEFT JOIN tokens b ON b.token_id = p.token2_id
QUALIFY row_number() OVER (PARTITION BY p.tx_id ORDER BY p.report_index, a.symbol, b.symbol) = 1
"""
    return swaps, arcane, fact, liquidity


# Check SQL (DuckDB): swaps (with report index), the published swap table and liquidity actions.
SWAPS_SQL, ARCANE_SWAPS_SQL, FACT_SWAPS_SQL, LIQUIDITY_ACTIONS_SQL = _defi_sql()
