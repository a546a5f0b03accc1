"""Blocks: decoding, the published block table, consensus batches and prover solutions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake import config
from chainlake.functions.chain import json_text, scale_down, vget
from chainlake.operators.dedup import latest_per_key

BLOCK_COLUMNS = [
    "block_id", "block_timestamp", "network_id", "tx_count", "block_hash", "previous_hash",
    "round", "rounds", "coinbase_target", "cumulative_proof_target", "cumulative_weight",
    "block_reward", "puzzle_reward",
]


def _reward(kind: str) -> Column:
    """Amount of the first of ratifications 0 and 1 whose type is ``kind``; later ones ignored."""
    first, second = "$.ratifications[0]", "$.ratifications[1]"
    return F.when(
        vget("block", f"{first}.type", "string") == kind, vget("block", f"{first}.amount", "decimal(38,0)")
    ).when(
        vget("block", f"{second}.type", "string") == kind,
        vget("block", f"{second}.amount", "decimal(38,0)"),
    )


def block_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines with a height, keyed by (network_id, block_id); every arrival kept."""
    meta = "$.header.metadata"
    return parsed.where(F.col("block_number").isNotNull()).select(
        F.col("block_number").alias("block_id"),
        vget("block", f"{meta}.network", "bigint").alias("network_id"),
        "block",
        "line",
        "file_name",
        "inserted_timestamp",
    )


def kept_blocks(parsed: DataFrame) -> DataFrame:
    """Latest arrival of each (network, height), with its header decoded and the block variant.

    Input is ``parse_feed`` output.  Lines without a height are dropped.  The latest
    registration time wins, then the greatest file name, then the greatest line text.
    """
    latest = latest_per_key(
        block_rows(parsed),
        ["network_id", "block_id"],
        ["inserted_timestamp desc", "file_name desc", "line desc"],
    )
    return block_header(latest.drop("line"))


def arrivals(parsed: DataFrame) -> DataFrame:
    """Every arrival of each block, decoded, with ``replaced_at``: when the next one was registered (null for the newest).

    The order is that of ``kept_blocks``, so ``kept_before`` finds its rows for any time without another sort.
    """
    order = Window.partitionBy("network_id", "block_id").orderBy("inserted_timestamp", "file_name", "line")
    following = F.lead("inserted_timestamp").over(order)
    return block_header(block_rows(parsed).withColumn("replaced_at", following).drop("line"))


def kept_before(arrived: DataFrame, before) -> DataFrame:
    """The ``kept_blocks`` of the lines registered before a time, from all ``arrivals``."""
    at = F.lit(before).cast("timestamp")
    newest = F.col("replaced_at").isNull() | (F.col("replaced_at") >= at)
    return arrived.where((F.col("inserted_timestamp") < at) & newest).drop("replaced_at")


def block_revisions(parsed: DataFrame) -> DataFrame:
    """Arrivals of blocks whose content differs from the arrival before, and what changed.

    Contents compare by a digest of their JSON with sorted keys.  A first pass finds the few
    blocks with more than one content from digests alone; only their lines are then sorted.
    """
    key = ["network_id", "block_id"]
    arrivals = block_rows(parsed).withColumn("content", F.sha2(json_text(F.col("block")), 256))
    revised = arrivals.groupBy(*(F.col(c).alias(f"__{c}") for c in key)).agg(
        F.min("content").alias("__least"), F.max("content").alias("__most")).where("__least <> __most")
    same = F.col("network_id").eqNullSafe(F.col("__network_id")) & (F.col("block_id") == F.col("__block_id"))
    transactions = vget("block", "$.transactions", "array<variant>")
    ids = F.array_distinct(F.array_compact(F.transform(transactions, lambda t: vget(t, "$.transaction.id", "string"))))
    state = F.struct(
        "content", vget("block", "$.block_hash", "string").alias("hash"), F.coalesce(ids, F.array().cast("array<string>")).alias("ids"))
    order = Window.partitionBy(*key).orderBy("inserted_timestamp", "file_name", "line")
    changes = (
        arrivals.join(revised, same, "left_semi")
        .withColumn("now", state)
        .withColumns({"before": F.lag("now").over(order), "place": F.row_number().over(order)})
        .where(F.col("before.content") != F.col("now.content"))
    )
    only = lambda one, other: F.size(F.array_except(f"{one}.ids", f"{other}.ids")).cast("bigint")
    return changes.select(
        *key,
        F.row_number().over(Window.partitionBy(*key).orderBy("place")).alias("revision"),
        F.col("inserted_timestamp").alias("revised_at"),
        "file_name",
        (~F.col("before.hash").eqNullSafe(F.col("now.hash"))).alias("hash_changed"),
        only("now", "before").alias("transactions_added"),
        only("before", "now").alias("transactions_removed"),
    )


def block_header(rows: DataFrame) -> DataFrame:
    """Decode header fields of chosen block rows; extra columns (``line``) pass through."""
    meta = "$.header.metadata"
    subdag = vget("block", "$.authority.subdag.subdag", "map<string,variant>")
    extra = [c for c in rows.columns if c not in ("block_id", "network_id", "block", "file_name", "inserted_timestamp")]
    return rows.select(
        "block_id",
        F.timestamp_seconds(vget("block", f"{meta}.timestamp", "bigint")).alias("block_timestamp"),
        "network_id",
        F.coalesce(F.array_size(vget("block", "$.transactions", "array<variant>")), F.lit(0))
        .cast("bigint")
        .alias("tx_count"),
        vget("block", "$.block_hash", "string").alias("block_hash"),
        vget("block", "$.previous_hash", "string").alias("previous_hash"),
        vget("block", f"{meta}.round", "bigint").alias("round"),
        F.array_sort(F.map_keys(subdag)).alias("rounds"),
        vget("block", f"{meta}.coinbase_target", "decimal(38,0)").alias("coinbase_target"),
        vget("block", f"{meta}.cumulative_proof_target", "decimal(38,0)").alias("cumulative_proof_target"),
        vget("block", f"{meta}.cumulative_weight", "decimal(38,0)").alias("cumulative_weight"),
        _reward("block_reward").alias("block_reward"),
        _reward("puzzle_reward").alias("puzzle_reward"),
        "block",
        "file_name",
        "inserted_timestamp",
        *extra,
    )


def decode_blocks(kept: DataFrame) -> DataFrame:
    """One row per kept block with its header fields, rewards and round keys."""
    return kept.select(*BLOCK_COLUMNS)


def fact_blocks(blocks: DataFrame) -> DataFrame:
    """Published blocks: network 0 is named ``mainnet``; rewards are 0 at genesis."""
    genesis = F.col("block_id") == 0
    return blocks.select(
        "block_id",
        "block_timestamp",
        F.when(F.col("network_id") == 0, F.lit(config.MAINNET_NAME)).alias("network"),
        "block_hash",
        "previous_hash",
        "tx_count",
        "round",
        "rounds",
        "coinbase_target",
        "cumulative_proof_target",
        "cumulative_weight",
        F.when(genesis, F.lit(0).cast("decimal(38,0)")).otherwise(F.col("block_reward")).alias("block_reward"),
        F.when(genesis, F.lit(0).cast("decimal(38,0)")).otherwise(F.col("puzzle_reward")).alias("puzzle_reward"),
    )


def round_batches(kept: DataFrame) -> DataFrame:
    """One row per consensus batch certificate: round key, batch id, author, committee, transmissions."""
    rounds = kept.select(
        "block_id",
        "block_timestamp",
        F.explode(vget("block", "$.authority.subdag.subdag", "map<string,array<variant>>")).alias(
            "round", "batches"
        ),
    )
    batches = rounds.select("block_id", "block_timestamp", "round", F.explode("batches").alias("b"))
    header = "$.batch_header"
    return batches.select(
        "block_id",
        "block_timestamp",
        "round",
        vget("b", f"{header}.batch_id", "string").alias("batch_id"),
        vget("b", f"{header}.author", "string").alias("author"),
        vget("b", f"{header}.committee_id", "string").alias("committee_id"),
        vget("b", f"{header}.transmission_ids", "array<string>").alias("transmission_ids"),
    )


def block_solutions(kept: DataFrame) -> DataFrame:
    """One row per prover solution with its share of the block's puzzle reward.

    The share is ``target / sum(targets of the block)`` rounded half up to 6 places (NULL
    for a zero or NULL sum); the sum is folded over the block's own array, so no shuffle.
    """
    sols = vget("block", "$.solutions.solutions.solutions", "array<variant>")
    targets = F.transform(sols, lambda s: vget(s, "$.target", "decimal(38,0)"))
    total = F.aggregate(
        F.filter(targets, lambda x: x.isNotNull()),
        F.lit(None).cast("decimal(38,0)"),
        lambda acc, x: F.coalesce(acc, F.lit(0).cast("decimal(38,0)")) + x,
    )
    rows = kept.select(
        "block_id",
        "block_timestamp",
        F.col("puzzle_reward").alias("block_puzzle_reward"),
        total.alias("__total"),
        F.explode(sols).alias("s"),
    )
    ps = "$.partial_solution"
    target = vget("s", "$.target", "decimal(38,0)")
    share = F.round(F.try_divide(target, F.nullif(F.col("__total"), F.lit(0))), 6)
    reward_raw = (share * F.col("block_puzzle_reward")).try_cast("decimal(38,6)")
    return rows.select(
        "block_id",
        "block_timestamp",
        "block_puzzle_reward",
        vget("s", f"{ps}.address", "string").alias("address"),
        vget("s", f"{ps}.counter", "string").alias("counter"),
        vget("s", f"{ps}.epoch_hash", "string").alias("epoch_hash"),
        vget("s", f"{ps}.solution_id", "string").alias("solution_id"),
        target.alias("target"),
        reward_raw.alias("reward_raw"),
    ).withColumn("reward", scale_down(F.col("reward_raw"), 6, 12))


def max_block_by_date(blocks: DataFrame) -> DataFrame:
    """Highest block per UTC date, leaving out the latest (unfinished) date."""
    daily = blocks.groupBy(F.to_date("block_timestamp").alias("block_date")).agg(
        F.max("block_id").alias("block_id")
    )
    last = daily.agg(F.max("block_date").alias("last"))
    return daily.join(F.broadcast(last), F.col("block_date") < F.col("last")).select("block_date", "block_id")


def recent_window(df: DataFrame, tips: DataFrame, n: int = 3, ts_col: str = "block_timestamp") -> DataFrame:
    """Rows dated on or after the n-th latest finished date of ``tips`` (no upper bound).

    Empty when fewer than n dates exist.  The bound is one row, broadcast to the filter.
    """
    nth = tips.select("block_date").orderBy(F.col("block_date").desc()).offset(n - 1).limit(1)
    bound = nth.select(F.col("block_date").alias("__bound"))
    return (
        df.join(F.broadcast(bound), F.to_date(F.col(ts_col)) >= F.col("__bound"))
        .drop("__bound")
    )


# Check SQL (DuckDB over the ``block_feed`` table): the latest arrival of each block.
KEPT_BLOCKS_SQL = """
WITH parsed AS (
  SELECT data AS line, file_name, inserted_timestamp,
         CASE WHEN json_valid(data) THEN json_extract(data, '$.data') END AS block
  FROM block_feed
), usable AS (
  SELECT * FROM parsed WHERE json_type(block) = 'OBJECT' AND NOT json_exists(block, '$.error')
), block_lines AS (
  SELECT TRY_CAST(json_extract_string(block, '$.header.metadata.height') AS BIGINT) AS block_id,
         TRY_CAST(json_extract_string(block, '$.header.metadata.network') AS BIGINT) AS network_id,
         block, line, file_name, inserted_timestamp
  FROM usable
)
SELECT * FROM block_lines WHERE block_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY network_id, block_id
                           ORDER BY inserted_timestamp DESC, file_name DESC, line DESC) = 1
"""

DECODE_BLOCKS_SQL = f"""
WITH kept AS ({KEPT_BLOCKS_SQL})
SELECT block_id,
       to_timestamp(CAST(json_extract_string(block, '$.header.metadata.timestamp') AS BIGINT)) AS block_timestamp,
       network_id,
       CAST(coalesce(json_array_length(block, '$.transactions'), 0) AS BIGINT) AS tx_count,
       json_extract_string(block, '$.block_hash') AS block_hash,
       json_extract_string(block, '$.previous_hash') AS previous_hash,
       TRY_CAST(json_extract_string(block, '$.header.metadata.round') AS BIGINT) AS round,
       list_sort(json_keys(block, '$.authority.subdag.subdag')) AS rounds,
       TRY_CAST(json_extract_string(block, '$.header.metadata.coinbase_target') AS DECIMAL(38,0)) AS coinbase_target,
       TRY_CAST(json_extract_string(block, '$.header.metadata.cumulative_proof_target') AS DECIMAL(38,0))
         AS cumulative_proof_target,
       TRY_CAST(json_extract_string(block, '$.header.metadata.cumulative_weight') AS DECIMAL(38,0)) AS cumulative_weight,
       CASE WHEN json_extract_string(block, '$.ratifications[0].type') = 'block_reward'
              THEN TRY_CAST(json_extract_string(block, '$.ratifications[0].amount') AS DECIMAL(38,0))
            WHEN json_extract_string(block, '$.ratifications[1].type') = 'block_reward'
              THEN TRY_CAST(json_extract_string(block, '$.ratifications[1].amount') AS DECIMAL(38,0)) END AS block_reward,
       CASE WHEN json_extract_string(block, '$.ratifications[0].type') = 'puzzle_reward'
              THEN TRY_CAST(json_extract_string(block, '$.ratifications[0].amount') AS DECIMAL(38,0))
            WHEN json_extract_string(block, '$.ratifications[1].type') = 'puzzle_reward'
              THEN TRY_CAST(json_extract_string(block, '$.ratifications[1].amount') AS DECIMAL(38,0)) END AS puzzle_reward
FROM kept
"""

FACT_BLOCKS_SQL = f"""
SELECT block_id, block_timestamp, CASE WHEN network_id = 0 THEN 'mainnet' END AS network, block_hash,
       previous_hash, tx_count, round, rounds, coinbase_target, cumulative_proof_target, cumulative_weight,
       CASE WHEN block_id = 0 THEN 0 ELSE block_reward END AS block_reward,
       CASE WHEN block_id = 0 THEN 0 ELSE puzzle_reward END AS puzzle_reward
FROM ({DECODE_BLOCKS_SQL})
"""

MAX_BLOCK_BY_DATE_SQL = f"""
WITH daily AS (SELECT CAST(block_timestamp AS DATE) AS block_date, max(block_id) AS block_id
               FROM ({DECODE_BLOCKS_SQL}) GROUP BY 1)
SELECT * FROM daily WHERE block_date < (SELECT max(block_date) FROM daily)
"""

FACT_BLOCK_SOLUTIONS_SQL = f"""
WITH kept AS ({KEPT_BLOCKS_SQL}),
sols AS (
  SELECT block_id,
         to_timestamp(CAST(json_extract_string(block, '$.header.metadata.timestamp') AS BIGINT)) AS block_timestamp,
         CASE WHEN json_extract_string(block, '$.ratifications[0].type') = 'puzzle_reward'
                THEN TRY_CAST(json_extract_string(block, '$.ratifications[0].amount') AS DECIMAL(38,0))
              WHEN json_extract_string(block, '$.ratifications[1].type') = 'puzzle_reward'
                THEN TRY_CAST(json_extract_string(block, '$.ratifications[1].amount') AS DECIMAL(38,0)) END
           AS block_puzzle_reward,
         unnest(CAST(json_extract(block, '$.solutions.solutions.solutions') AS JSON[])) AS s
  FROM kept
), typed AS (
  SELECT *, TRY_CAST(json_extract_string(s, '$.target') AS DECIMAL(38,0)) AS target FROM sols
), shared AS (
  SELECT *, sum(target) OVER (PARTITION BY block_id, block_timestamp) AS total FROM typed
)
SELECT block_id, block_timestamp, block_puzzle_reward,
       json_extract_string(s, '$.partial_solution.address') AS address,
       json_extract_string(s, '$.partial_solution.counter') AS counter,
       json_extract_string(s, '$.partial_solution.epoch_hash') AS epoch_hash,
       json_extract_string(s, '$.partial_solution.solution_id') AS solution_id,
       target,
       CAST(round(CAST(target AS DECIMAL(38,12)) / NULLIF(total, 0), 6) * block_puzzle_reward AS DECIMAL(38,6))
         AS reward_raw,
       CAST(CAST(round(CAST(target AS DECIMAL(38,12)) / NULLIF(total, 0), 6) * block_puzzle_reward AS DECIMAL(38,6))
            / 1000000 AS DECIMAL(38,12)) AS reward
FROM shared
"""

# Check SQL (DuckDB): one row per consensus batch certificate.
FACT_BLOCK_ROUND_BATCHES_SQL = f"""
WITH kept AS ({KEPT_BLOCKS_SQL}),
r AS (SELECT block_id, to_timestamp(CAST(json_extract_string(block, '$.header.metadata.timestamp') AS BIGINT))
               AS block_timestamp, unnest(json_keys(block, '$.authority.subdag.subdag')) AS round, block FROM kept),
b AS (SELECT block_id, block_timestamp, round,
             unnest(CAST(json_extract(block, '$.authority.subdag.subdag."' || round || '"') AS JSON[])) AS x FROM r)
SELECT block_id, block_timestamp, round, json_extract_string(x, '$.batch_header.batch_id') AS batch_id,
       json_extract_string(x, '$.batch_header.author') AS author,
       json_extract_string(x, '$.batch_header.committee_id') AS committee_id,
       CAST(json_extract(x, '$.batch_header.transmission_ids') AS VARCHAR[]) AS transmission_ids
FROM b
"""
