"""Incremental upkeep of the chain tables from newly landed feed lines.

A run reads only the lines registered since the stored tables' cursor (minus a 5-minute
overlap), keeps the newest arrival of each block, and compares it with the stored
line of that block.  Only heights whose line changed are recomputed: every table that
derives from one block is rewritten for those heights alone, fact transactions for the
touched transaction ids from the earliest touched date on, and hourly metrics from the
earliest touched hour on.  Small registry and exchange tables are rebuilt from the
stored program calls, never from the raw feed.  Replaying a run changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from chainlake import config
from chainlake.functions.chain import vget
from chainlake.functions.keys import audit_columns
from chainlake.operators.dedup import latest_per_key
from chainlake.operators.store import TableStore
from chainlake.plans import blocks as B
from chainlake.plans import defi as D
from chainlake.plans import ingest as G
from chainlake.plans import metrics as H
from chainlake.plans import transactions as X
from chainlake.plans import transfers as T

DATE = "block_date"
KEPT = "kept_lines"
BLOCK_KEY = ["network_id", "block_id"]

# Tables rewritten per touched height, in dependency order.
BLOCK_TABLES = [
    "decode_blocks", "fact_blocks", "fact_block_round_batches", "fact_block_solutions",
    "decode_transactions", "fact_transitions", "transaction_fees", "program_deployments",
    "native_transfers", "token_transfers", "fact_transfers",
]
# Tables rebuilt whole from stored program calls.
REGISTRY_TABLES = [
    "token_registrations", "dim_token_registrations", "arcane_swaps", "fact_swaps",
    "liquidity_actions", "fact_liquidity_pool_actions", "dim_programs",
]
# Columns hashed into each stored table's row key (``<table>_id``).
ROW_KEYS = {
    "decode_blocks": ["block_id"],
    "fact_blocks": ["block_id"],
    "fact_block_round_batches": ["block_id", "batch_id"],
    "fact_block_solutions": ["block_id", "solution_id"],
    "decode_transactions": ["tx_id"],
    "fact_transitions": ["transition_id"],
    "transaction_fees": ["tx_id", "transition_id"],
    "program_deployments": ["program_id", "edition"],
    "native_transfers": ["tx_id", "transition_id", "transfer_type"],
    "token_transfers": ["tx_id", "transition_id", "transfer_type"],
    "fact_transfers": ["tx_id", "transition_id", "transfer_type"],
    "fact_transactions": ["tx_id"],
    "token_registrations": ["token_id"],
    "dim_token_registrations": ["token_id"],
    "arcane_swaps": ["tx_id", "from_id"],
    "fact_swaps": ["tx_id", "platform", "swapper"],
    "liquidity_actions": ["tx_id", "token1_id", "token2_id"],
    "fact_liquidity_pool_actions": ["tx_id", "liquidity_pool_protocol", "token1_id", "token2_id"],
    "dim_programs": ["program_id", "edition"],
    "ez_core_metrics_hourly": ["block_timestamp_hour"],
}


def keyed(name: str, df: DataFrame, as_of, run_id: str) -> DataFrame:
    """Add the table's hashed row key and audit columns (first insert time is kept on merge)."""
    return audit_columns(df, ROW_KEYS[name], f"{name}_id", as_of, run_id)


def _run_id(as_of) -> str:
    return f"refresh-{as_of}"


CHAIN_TABLES = BLOCK_TABLES[:8] + ["fact_transactions"] + BLOCK_TABLES[8:] + REGISTRY_TABLES + [
    "ez_core_metrics_hourly"
]


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn(DATE, F.to_date("block_timestamp"))


def _as_feed(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("line").alias("data"),
        F.lit(None).cast("int").alias("partition_key"),
        "file_name",
        "inserted_timestamp",
    )


def calls_from_table(transitions: DataFrame) -> DataFrame:
    """Stored program calls with their JSON inputs and outputs turned back into variant arrays."""
    return transitions.withColumns(
        {
            "inputs_v": vget(F.try_parse_json("inputs"), "$", "array<variant>"),
            "outputs_v": vget(F.try_parse_json("outputs"), "$", "array<variant>"),
        }
    )


def cursor(store: TableStore):
    """Registration time of the newest line already folded in, or None before the first run."""
    kept = store.read(KEPT)
    if kept is None:
        return None
    return kept.agg(F.max("inserted_timestamp")).first()[0]


def new_lines(feed: DataFrame, store: TableStore, as_of=None,
              lookback_minutes: int = config.LOOKBACKS.chain_minutes) -> DataFrame:
    """Feed lines registered since the cursor minus the overlap, and not after ``as_of``."""
    c = cursor(store)
    rows = feed
    if c is not None:
        rows = rows.where(F.col("inserted_timestamp") >= F.lit(c - _dt.timedelta(minutes=lookback_minutes)))
    if as_of is not None:
        rows = rows.where(F.col("inserted_timestamp") <= F.lit(as_of))
    return rows


# Up to so many heights are sent to all tasks (about 40 bytes each), so that the rows they meet stay in place.
FEW_HEIGHTS = 4_000_000
# Transaction ids are longer.
FEW_IDS = 500_000


def sent_if_few(keys: DataFrame, most: int = FEW_HEIGHTS) -> DataFrame:
    """Keys (of a frame that is cheap to count), to be broadcast in joins unless there are too many."""
    return F.broadcast(keys) if keys.count() <= most else keys


def lines_at(stored: DataFrame, heights: DataFrame) -> DataFrame:
    """Stored lines of the given heights, reading no text of other dates.

    Dates and bounds of the heights come from a scan without the text column; they then prune
    the scan that reads it.
    """
    found = stored.select("block_id", DATE).join(heights, "block_id", "left_semi").agg(
        F.collect_set(DATE).alias("dates"), F.count_if(F.col(DATE).isNull()).alias("undated"),
        F.min("block_id").alias("lo"), F.max("block_id").alias("hi"),
    ).first()
    dated = F.col(DATE).isin(found["dates"])
    near = (dated | F.col(DATE).isNull()) if found["undated"] else dated
    return stored.where(near & F.col("block_id").between(found["lo"], found["hi"])).join(heights, "block_id", "left_semi")


def _of_blocks(lines: DataFrame, blocks: DataFrame, how: str) -> DataFrame:
    """Lines whose block is (``left_semi``) or is not (``left_anti``) among the given ones."""
    same = F.col("l.network_id").eqNullSafe(F.col("b.network_id")) & (F.col("l.block_id") == F.col("b.block_id"))
    return lines.alias("l").join(blocks.alias("b"), same, how)


def newest_lines(arrived: DataFrame) -> DataFrame:
    """The newest arrival of each block.

    Most blocks arrive once.  Their lines stay where they are; only those of blocks that
    arrived again are shuffled with their text.
    """
    order = ["inserted_timestamp desc", "file_name desc", "line desc"]
    repeated = arrived.groupBy(*BLOCK_KEY).count().where("count > 1").select(*BLOCK_KEY).checkpoint(eager=True)
    if repeated.count() > FEW_HEIGHTS:
        return latest_per_key(arrived, BLOCK_KEY, order).checkpoint(eager=True)
    repeated = F.broadcast(repeated)
    newest = latest_per_key(_of_blocks(arrived, repeated, "left_semi"), BLOCK_KEY, order)
    return _of_blocks(arrived, repeated, "left_anti").unionByName(newest.checkpoint(eager=True))


def fold_lines(spark: SparkSession, store: TableStore, lines: DataFrame) -> tuple[DataFrame, list, Callable[[], None]] | None:
    """Find the newest arrival of each block among new and stored lines.

    Returns the kept blocks (decoded, with their variant) at every touched height, across
    networks, persisted for reuse by all child tables; the touched dates; and a function that
    stores the lines.  It must be called last: the stored lines record what all tables
    hold, so a run that stops before is repeated in full.  None when nothing changed.
    """
    parsed = G.parse_feed(lines)
    arrived = B.block_header(B.block_rows(parsed)).select(
        *BLOCK_KEY, "line", "file_name", "inserted_timestamp", F.to_date("block_timestamp").alias(DATE))
    winners = newest_lines(arrived)
    stored = store.read(KEPT)
    if stored is not None:
        stored = lines_at(stored, sent_if_few(winners.select("block_id").distinct().checkpoint(eager=True)))
        # Only lines of stored blocks have to meet their old text.
        known = sent_if_few(stored.select(*BLOCK_KEY).distinct().checkpoint(eager=True))
        old = stored.select(*[F.col(c).alias(f"__{c}") for c in BLOCK_KEY],
                            F.struct("inserted_timestamp", "file_name", "line").alias("__old"))
        same = F.col("network_id").eqNullSafe(F.col("__network_id")) & (F.col("block_id") == F.col("__block_id"))
        newer = F.struct("inserted_timestamp", "file_name", "line") > F.col("__old")
        again = _of_blocks(winners, known, "left_semi").join(old, same).where(newer).select(*winners.columns)
        winners = _of_blocks(winners, known, "left_anti").unionByName(again.checkpoint(eager=True))
    chosen = winners.select(*BLOCK_KEY, DATE).checkpoint(eager=True)
    if chosen.isEmpty():
        return None
    touched = chosen.select(DATE)
    at_heights = winners
    if stored is not None:
        reached = sent_if_few(chosen.select("block_id").distinct())
        replaced = stored.join(reached, "block_id", "left_semi")
        touched = touched.union(replaced.select(DATE))
        unchanged = _of_blocks(replaced, sent_if_few(chosen.select(*BLOCK_KEY)), "left_anti")
        at_heights = winners.unionByName(unchanged.select(*winners.columns))
    dates = [r[0] for r in touched.distinct().collect()]
    kept = B.block_header(B.block_rows(G.parse_feed(_as_feed(at_heights))).drop("line"))
    commit = partial(store.merge, KEPT, winners, BLOCK_KEY, DATE, delete=chosen.select(*BLOCK_KEY), parts=dates,
                     few=chosen.count() <= FEW_HEIGHTS)
    return kept.persist(StorageLevel.MEMORY_AND_DISK), dates, commit


def refresh_block_tables(store: TableStore, kept: DataFrame, dates: list, as_of=None) -> dict:
    """Rewrite every per-block table for the touched heights; return the touched bounds."""
    heights = kept.select("block_id").distinct()
    few = heights.count() <= FEW_HEIGHTS
    txf = X.transactions_frame(kept)
    trf = X.transitions_frame(txf)
    blocks = B.decode_blocks(kept)
    native = T.native_transfers(trf)
    token = T.token_transfers(trf)
    tables = {
        "decode_blocks": blocks,
        "fact_blocks": B.fact_blocks(blocks),
        "fact_block_round_batches": B.round_batches(kept),
        "fact_block_solutions": B.block_solutions(kept),
        "decode_transactions": X.decode_transactions(txf),
        "fact_transitions": X.fact_transitions(trf),
        "transaction_fees": X.transaction_fees(txf),
        "program_deployments": X.program_deployments(txf).withColumnRenamed(
            "deployment_block_timestamp", "block_timestamp").withColumnRenamed("deployment_block_id", "block_id"),
        "native_transfers": native,
        "token_transfers": token,
        "fact_transfers": T.fact_transfers(native, token),
    }
    old_txs = None
    # The fact table is written last, so after a stopped run it still names the replaced ids.
    stored_txs = store.read("fact_transactions")
    if stored_txs is not None:
        old_txs = (
            stored_txs.where(F.col(DATE).isin(dates))
            .join(F.broadcast(heights) if few else heights, "block_id", "left_semi")
            .select("tx_id")
        )
    new_txs = tables["decode_transactions"].select("tx_id")
    touched_txs = (new_txs if old_txs is None else new_txs.union(old_txs)).distinct().checkpoint(eager=True)
    stamp = as_of if as_of is not None else F.current_timestamp()
    _each(lambda item: store.merge(item[0], _dated(keyed(item[0], item[1], stamp, _run_id(as_of))), ["block_id"],
                                   DATE, keep=("inserted_timestamp",), delete=heights,
                                   parts=dates, few=few), tables.items())
    bounds = kept.agg(F.min("block_timestamp").alias("lo")).first()
    # Registry and exchange tables change only through their programs' calls or deployments.
    program = F.col("program_id")
    registry = not (
        tables["fact_transitions"]
        .where((program == config.TOKEN_PROGRAM) | F.lower(program).startswith(config.EXCHANGE_PROGRAM_PREFIX))
        .isEmpty()
        and tables["program_deployments"].isEmpty()
        and (stored_txs is None or old_txs.isEmpty())
    )
    return {"touched_txs": touched_txs, "lo": bounds["lo"], "registry": registry}


# Independent table writes are submitted together: each is a few small Spark jobs, and
# the scheduler runs jobs from several threads side by side.
WRITERS = 4


def _each(fn, items) -> None:
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        for future in [pool.submit(fn, item) for item in items]:
            future.result()


def refresh_fact_transactions(store: TableStore, kept: DataFrame, touched_txs: DataFrame, lo, as_of=None) -> None:
    """Recompute fact rows of touched transaction ids dated on or after the earliest touched date.

    A transaction that is stored once, in a touched block, can only meet its own fee, so its
    row comes from the block alone.  Stored transactions and fees are joined for the other ids.
    """
    if lo is None:
        return
    day = lo.date() if isinstance(lo, _dt.datetime) else lo
    scope = F.col(DATE) >= F.lit(day)
    stored = store.read("decode_transactions").where(scope)
    heights = kept.select("block_id", F.lit(True).alias("__touched")).distinct()
    places = stored.select("tx_id", "block_id").join(touched_txs, "tx_id", "left_semi")
    outside = F.count_if(F.col("__touched").isNull())
    apart = (
        places.join(sent_if_few(heights), "block_id", "left")
        .groupBy("tx_id").agg(F.count("*").alias("rows"), outside.alias("outside"))
        .where("rows > 1 OR outside > 0").select("tx_id").checkpoint(eager=True)
    )
    several = sent_if_few(apart, FEW_IDS)
    txf = X.transactions_frame(kept).where(F.to_date("block_timestamp") >= F.lit(day))
    business = X.fact_transactions_of_blocks(txf.join(several, "tx_id", "left_anti"))
    if not apart.isEmpty():
        txs = stored.join(several, "tx_id", "left_semi")
        fees = store.read("transaction_fees").where(scope).join(several, "tx_id", "left_semi")
        business = business.unionByName(X.fact_transactions(txs.select(*X.TRANSACTION_COLUMNS), fees.select(*X.FEE_COLUMNS)))
    stamp = as_of if as_of is not None else F.current_timestamp()
    fact = _dated(keyed("fact_transactions", business, stamp, _run_id(as_of)))
    store.merge("fact_transactions", fact, ["tx_id"], DATE, keep=("inserted_timestamp",), scope=scope,
                delete=touched_txs)


def refresh_registry(spark: SparkSession, store: TableStore, genesis_source: str = X.DEFAULT_GENESIS_SOURCE,
                     as_of=None) -> None:
    """Rebuild token, exchange and program tables from stored calls (filtered scans)."""
    stored = store.read("fact_transitions")
    if stored is None:
        return
    calls = calls_from_table(
        stored.where(
            (F.col("program_id") == config.TOKEN_PROGRAM)
            | F.lower("program_id").startswith(config.EXCHANGE_PROGRAM_PREFIX)
        ).select(*X.CALL_COLUMNS)
    )
    tokens = T.token_registrations(spark, calls).checkpoint(eager=True)
    swaps = D.swaps_frame(calls, tokens)
    liq = D.liquidity_actions(calls, tokens)
    deps = store.read("program_deployments")
    if deps is None:
        deps = spark.createDataFrame([], X.DEPLOYMENT_SCHEMA)
    else:
        deps = deps.withColumnRenamed(
            "block_timestamp", "deployment_block_timestamp").withColumnRenamed("block_id", "deployment_block_id")
    out = {
        "token_registrations": tokens,
        "dim_token_registrations": T.dim_token_registrations(tokens),
        "arcane_swaps": D.arcane_swaps(swaps),
        "fact_swaps": D.fact_swaps(swaps),
        "liquidity_actions": liq,
        "fact_liquidity_pool_actions": D.fact_liquidity_pool_actions(liq),
        "dim_programs": X.dim_programs(spark, deps, genesis_source),
    }
    stamp = as_of if as_of is not None else F.current_timestamp()

    def write(item):
        name, df = item
        new = keyed(name, df, stamp, _run_id(as_of))
        old = store.read(name)
        if old is not None:
            # Rows whose key was stored before keep their first insert time.
            first = old.groupBy(f"{name}_id").agg(F.min("inserted_timestamp").alias("__first"))
            new = new.join(first, f"{name}_id", "left").withColumn(
                "inserted_timestamp", F.coalesce("__first", "inserted_timestamp")).drop("__first")
        store.write(name, new)

    _each(write, out.items())


def refresh_hourly(store: TableStore, prices: DataFrame, as_of, block_lo, tx_lo, prev_as_of,
                   early_bound: str = config.EARLY_BOUND) -> None:
    """Recompute hourly metrics from the earliest hour touched by blocks or transactions.

    An input without changes falls back to ``early_bound``; hours that closed since the
    previous run (its ``as_of``) are always included.
    """
    early = _dt.datetime.fromisoformat(early_bound)
    candidates = [block_lo or early, tx_lo or early]
    if prev_as_of is not None:
        candidates.append(prev_as_of)
    lo = min(_naive(c) for c in candidates)
    day = _dt.datetime(lo.year, lo.month, lo.day)
    blocks = store.read("fact_blocks")
    txs = store.read("fact_transactions")
    if blocks is None or txs is None:
        return
    since = (F.col(DATE) >= F.lit(day.date())) & (F.col("block_timestamp") >= F.lit(day))
    hourly = H.core_metrics_hourly(
        H.block_metrics_hourly(blocks.where(since), as_of),
        H.tx_metrics_hourly(txs.where(since), as_of),
        prices,
    )
    hourly = keyed("ez_core_metrics_hourly", hourly, as_of, _run_id(as_of)).withColumn(
        DATE, F.to_date("block_timestamp_hour"))
    store.replace_range("ez_core_metrics_hourly", hourly, DATE, day.date())


def _naive(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    return _dt.datetime.fromisoformat(str(value))


def run_once(spark: SparkSession, store: TableStore, lines: DataFrame, prices: DataFrame, as_of,
             prev_as_of=None, refresh_metrics: bool = True) -> bool:
    """One refresh over the given new lines.  Returns whether any block changed."""
    folded = fold_lines(spark, store, lines)
    if folded is None:
        if refresh_metrics and prev_as_of is not None:
            refresh_hourly(store, prices, as_of, None, None, prev_as_of)
        return False
    kept, dates, commit = folded
    touched = refresh_block_tables(store, kept, dates, as_of)
    refresh_fact_transactions(store, kept, touched["touched_txs"], touched["lo"], as_of)
    if touched["registry"] or store.read("dim_programs") is None:
        refresh_registry(spark, store, as_of=as_of)
    if refresh_metrics:
        refresh_hourly(store, prices, as_of, touched["lo"], touched["lo"], prev_as_of)
    commit()
    kept.unpersist()
    return True


def run_schedule(spark: SparkSession, store: TableStore, feed: DataFrame, prices: DataFrame,
                 runs: list) -> None:
    """Run refreshes at increasing ``as_of`` times, each seeing the lines registered by then."""
    prev = None
    for as_of in runs:
        lines = new_lines(feed, store, as_of)
        run_once(spark, store, lines, prices, as_of, prev)
        prev = as_of


def schedule(feed: DataFrame, n: int = 3) -> list:
    """``n`` evenly spaced run times ending at the newest registration time of the feed."""
    lo, hi = feed.agg(F.min("inserted_timestamp"), F.max("inserted_timestamp")).first()
    if lo is None:
        return []
    step = (hi - lo) / n
    return [lo + step * (i + 1) for i in range(n - 1)] + [hi]


def table_counts(spark: SparkSession, store: TableStore, names: list[str]) -> DataFrame:
    """(table_name, row_count) of stored tables; a table never written counts 0."""
    rows = []
    for name in names:
        df = store.read(name)
        rows.append((name, 0 if df is None else df.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
