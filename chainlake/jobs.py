"""Job entry points: each takes ``(spark, data_dir)`` and returns the table it computes.

``data_dir`` holds the landed tables (``block_feed`` and the shared feeds, one Parquet
table each).  Jobs that depend on "now" use the registration time of the newest landed
line unless an ``as_of`` is given.  Jobs that persist tables write below the session's
checkpoint folder (see ``chainlake.session.shared_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake import config
from chainlake.lake import Lake
from chainlake.operators import checks as Q
from chainlake.operators.dedup import latest_per_key as _latest_per_key
from chainlake.operators.merge import changed_since as _changed_since
from chainlake.operators.sequence import gap_ranges as _gap_ranges
from chainlake.operators.sequence import sequence_gaps
from chainlake.functions.keys import audit_columns
from chainlake.plans import analytics as A
from chainlake.plans import audits as O
from chainlake.plans import balances as L
from chainlake.plans import blocks as B
from chainlake.plans import defi as D
from chainlake.plans import ingest as G
from chainlake.plans import metrics as H
from chainlake.plans import prices as P
from chainlake.plans import programs as R
from chainlake.plans import tracing as C
from chainlake.plans import transactions as X
from chainlake.session import shared_dir


def _lake(spark: SparkSession, data_dir: str) -> Lake:
    return Lake(spark, data_dir)


# Ingest and backfill planning ---------------------------------------------------

def ingest_raw_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.ingest_raw_blocks(_lake(spark, data_dir).feed)


def ingest_recent_blocks(spark: SparkSession, data_dir: str, as_of=None, days: int = 3) -> DataFrame:
    lake = _lake(spark, data_dir)
    return G.ingest_recent_blocks(lake.feed, as_of or lake.as_of, days)


def landed_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.landed_heights(_lake(spark, data_dir).parsed)


def backfill_manifest(spark: SparkSession, data_dir: str, head: int | None = None,
                      limit: int = config.REQUEST_LIMIT) -> DataFrame:
    """Requests for missing heights up to ``head`` (default: the highest landed height)."""
    lake = _lake(spark, data_dir)
    landed = G.landed_heights(lake.parsed)
    if head is None:
        head = landed.agg(F.max("block_number")).first()[0] or 0
    return G.backfill_manifest(G.expected_heights(spark, head), landed, limit)


# Blocks -------------------------------------------------------------------------

def decode_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).blocks


def fact_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).fact_blocks


def fact_block_round_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).round_batches


def fact_block_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).solutions


def max_block_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).tips


def recent_blocks_window(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    lake = _lake(spark, data_dir)
    return B.recent_window(lake.fact_blocks, lake.tips, n).select(
        "block_id", "network", "block_timestamp", "block_hash", "tx_count"
    )


def recent_swaps_window(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    lake = _lake(spark, data_dir)
    return B.recent_window(lake.fact_swaps, lake.tips, n).select(
        "tx_id", "platform", "swapper", "block_timestamp", "root_action"
    )


# Transactions -------------------------------------------------------------------

def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).transactions


def fact_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).transitions


def transaction_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).fees


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).fact_transactions


def program_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).deployments


def dim_programs(spark: SparkSession, data_dir: str,
                 genesis_source: str = X.DEFAULT_GENESIS_SOURCE) -> DataFrame:
    return X.dim_programs(spark, _lake(spark, data_dir).deployments, genesis_source)


# Transfers and tokens -----------------------------------------------------------

def native_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).native_transfers


def token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).token_transfers


def fact_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).fact_transfers


def token_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).tokens


def dim_token_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).dim_tokens


# Exchange -------------------------------------------------------------------------

def arcane_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.arcane_swaps(_lake(spark, data_dir).swaps)


def fact_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).fact_swaps


def liquidity_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).liquidity


def fact_liquidity_pool_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.fact_liquidity_pool_actions(_lake(spark, data_dir).liquidity)


# Labels and prices --------------------------------------------------------------

def dim_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).labels


def native_asset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).native_meta


def native_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).native_prices


def dim_asset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).asset_meta


def fact_prices_ohlc_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return P.prices_ohlc_hourly(lake.shared("provider_price_feed"), lake.asset_meta)


def token_asset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).token_meta


def token_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).token_prices


def token_prices_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.token_prices(_lake(spark, data_dir).shared("token_price_feed"), per_hour=True)


def ez_asset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return P.ez_asset_metadata(lake.token_meta, lake.native_meta)


def ez_prices_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).ez_prices


# Hourly metrics -----------------------------------------------------------------

def block_metrics_hourly(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = _lake(spark, data_dir)
    return H.block_metrics_hourly(lake.fact_blocks, as_of or lake.as_of)


def tx_metrics_hourly(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = _lake(spark, data_dir)
    return H.tx_metrics_hourly(lake.fact_transactions, as_of or lake.as_of)


def ez_core_metrics_hourly(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = _lake(spark, data_dir)
    now = as_of or lake.as_of
    return H.core_metrics_hourly(
        H.block_metrics_hourly(lake.fact_blocks, now),
        H.tx_metrics_hourly(lake.fact_transactions, now),
        lake.ez_prices,
    )


# Reports ----------------------------------------------------------------------------

def top_fee_payers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return A.top_fee_payers(_lake(spark, data_dir).fact_transactions, k)


def labeled_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return A.labeled_transfers(lake.fact_transfers, lake.labels)


def token_transfer_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return A.token_transfer_volume_daily(lake.fact_transfers, lake.dim_tokens)


def new_addresses_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return A.new_addresses_daily(lake.fact_transactions, lake.fact_transfers)


def block_interval_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.block_interval_daily(_lake(spark, data_dir).fact_blocks)


def fee_payer_tx_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fee_payer_tx_share_hourly(_lake(spark, data_dir).fact_transactions)


def daily_native_volume_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return A.daily_native_volume_usd(lake.fact_transfers, lake.ez_prices)


def exchange_flows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return A.exchange_flows_daily(lake.fact_transfers, lake.labels)


def prover_rewards_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return A.prover_rewards_daily(lake.solutions, lake.labels)


def validator_batches_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.validator_batches_daily(_lake(spark, data_dir).round_batches)


def program_calls_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.program_calls_daily(_lake(spark, data_dir).transitions)


def public_credit_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.public_credit_flows(_lake(spark, data_dir).fact_transfers)


def swap_volume_by_pair_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.swap_volume_by_pair_daily(_lake(spark, data_dir).fact_swaps)


def approx_fee_payers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return A.approx_fee_payers_daily(lake.fact_transactions, lake.fact_transfers)


def deployments_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.deployments_daily(_lake(spark, data_dir).deployments)


def fee_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fee_quantiles_daily(_lake(spark, data_dir).fact_transactions)


# Audits and checks --------------------------------------------------------------

def blocks_completeness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = _lake(spark, data_dir)
    return O.blocks_completeness(lake.fact_blocks, as_of or lake.as_of)


def transactions_completeness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = _lake(spark, data_dir)
    return O.transactions_completeness(lake.fact_blocks, lake.blocks, lake.transactions, as_of or lake.as_of)


def transitions_completeness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = _lake(spark, data_dir)
    return O.transitions_completeness(lake.fact_blocks, lake.transactions, lake.transitions, as_of or lake.as_of)


def block_height_gaps(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Neighbouring heights that are not consecutive among blocks dated up to yesterday."""
    lake = _lake(spark, data_dir)
    now = F.lit(as_of or lake.as_of).cast("timestamp")
    upto = lake.blocks.where(F.to_date("block_timestamp") <= F.date_sub(F.to_date(now), 1))
    return sequence_gaps(upto, "block_id")


def gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gap_ranges(_lake(spark, data_dir).fact_blocks, "block_id")


def tx_count_gaps(spark: SparkSession, data_dir: str, child: str = "decode_transactions",
                  include_missing: bool = False) -> DataFrame:
    lake = _lake(spark, data_dir)
    children = {
        "decode_transactions": lambda: lake.transactions,
        "fact_transactions": lambda: lake.fact_transactions,
        "fact_transitions": lambda: lake.transitions,
        "transaction_fees": lambda: lake.fees,
    }
    return Q.tx_gaps(lake.blocks, children[child](), include_missing)


def compare_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published blocks against decoded blocks on (block_id, block_hash)."""
    lake = _lake(spark, data_dir)
    return Q.compare_subset(lake.fact_blocks, lake.blocks, ["block_id", "block_hash"])


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Succeeded transactions without a fee payer."""
    txs = _lake(spark, data_dir).fact_transactions
    return Q.check_not_null(txs, "fee_payer", F.col("tx_succeeded")).select(
        "tx_id", "block_id", "fee_payer", "tx_succeeded"
    )


def transfer_privacy_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public parts of each native transfer kind that are missing."""
    t = _lake(spark, data_dir).native_transfers
    kind = F.col("transfer_type")
    rules = [
        ("sender", F.col("sender").isNull()
         & kind.isin("transfer_public", "transfer_public_as_signer", "transfer_public_to_private")),
        ("receiver", F.col("receiver").isNull()
         & kind.isin("transfer_public", "transfer_public_as_signer", "transfer_private_to_public")),
        ("amount", F.col("amount").isNull() & (kind != "transfer_private")),
    ]
    flagged = t.select(
        "transition_id", "transfer_type",
        F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])).alias("failed_check"),
    )
    return flagged.where(F.col("failed_check").isNotNull())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_unique(_lake(spark, data_dir).blocks, ["network_id", "block_id"])


def accepted_values_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    txs = _lake(spark, data_dir).transactions
    return Q.check_accepted_values(txs, "tx_type", ["deploy", "execute", "fee"]).select(
        "tx_id", "block_id", "tx_type"
    )


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    sols = _lake(spark, data_dir).solutions
    return Q.check_min(sols, ["block_id", "solution_id"], ["target", "block_puzzle_reward", "reward_raw"], 0)


def freshness_check(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lake = _lake(spark, data_dir)
    return Q.check_freshness(lake.fact_blocks, "block_timestamp", 3 * 3600, as_of or lake.as_of)


# Declared column types of the published block table.
FACT_BLOCK_TYPES = [
    ("block_id", ["bigint", "int", "decimal(38,0)"]),
    ("tx_count", ["bigint", "int", "decimal(38,0)"]),
    ("block_timestamp", ["timestamp", "timestamp_ntz"]),
    ("block_hash", ["string"]),
]


def column_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_column_types(spark, _lake(spark, data_dir).fact_blocks, FACT_BLOCK_TYPES)


def changed_since(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Landed lines a block refresh would read: registered at or after the decoded blocks'
    latest change minus 5 minutes.  The decoded blocks' change time is their line's
    registration time."""
    lake = _lake(spark, data_dir)
    target = lake.kept.select(F.col("inserted_timestamp").alias("modified_timestamp"))
    source = G.ingest_raw_blocks(lake.feed)
    rows = _changed_since(source, target, config.LOOKBACKS.chain_minutes, "inserted_timestamp")
    return rows.select("block_number", "file_name", "inserted_timestamp")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _lake(spark, data_dir).parsed.select("block_number", "file_name", "inserted_timestamp")
    return _latest_per_key(raw, ["block_number"], ["inserted_timestamp desc", "file_name desc"])


def surrogate_keys(spark: SparkSession, data_dir: str, as_of=None, run_id: str = "chainlake") -> DataFrame:
    lake = _lake(spark, data_dir)
    keyed = audit_columns(lake.fact_blocks, ["block_id"], "fact_blocks_id", as_of or lake.as_of, run_id)
    return keyed.select("block_id", "fact_blocks_id", "inserted_timestamp", "modified_timestamp", "_invocation_id")


# Persisted tables, incremental runs and check suites -------------------------------

def _store(spark: SparkSession, job: str, root: str | None = None):
    """The tables below ``root``, which later runs find again; without it, below a new shared folder."""
    import uuid

    from chainlake.operators.store import TableStore

    return TableStore(spark, root) if root else TableStore(spark, f"{shared_dir(spark)}/chainlake/{job}-{uuid.uuid4().hex[:12]}")


def _split_time(lake: Lake):
    """Midpoint of the feed's registration times: lines before it form a first load."""
    lo, hi = lake.feed.agg(F.min("inserted_timestamp"), F.max("inserted_timestamp")).first()
    return lo + (hi - lo) / 2


def upsert_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded blocks loaded from the older half of the feed, then upserted with the newer half.

    Matched blocks keep their first ``inserted_timestamp``; ``modified_timestamp`` is the
    registration time of the line that produced the row.
    """
    lake = _lake(spark, data_dir)
    cut = _split_time(lake)
    store = _store(spark, "upsert_blocks")

    def load(lines):
        kept = _latest_per_key(Lake(spark, data_dir, feed=lines).kept, ["block_id"], ["inserted_timestamp desc"])
        return kept.select(
            "block_id", "block_hash", F.to_date("block_timestamp").alias("block_date"),
            F.col("inserted_timestamp").alias("inserted_timestamp"),
            F.col("inserted_timestamp").alias("modified_timestamp"),
        )

    store.write("decode_blocks", load(lake.feed.where(F.col("inserted_timestamp") < F.lit(cut))), "block_date")
    store.merge("decode_blocks", load(lake.feed.where(F.col("inserted_timestamp") >= F.lit(cut))),
                ["block_id"], "block_date", keep=("inserted_timestamp",))
    return store.read("decode_blocks").select("block_id", "block_hash", "inserted_timestamp", "modified_timestamp")


def upsert_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded transactions from the older half of the feed, merged with the newer half on tx_id,
    matching only stored rows dated on or after the batch's earliest date."""
    lake = _lake(spark, data_dir)
    cut = _split_time(lake)
    store = _store(spark, "upsert_bounded")

    def load(lines):
        txs = Lake(spark, data_dir, feed=lines).txf.select(
            "tx_id", "block_id", "block_timestamp", "status", F.to_date("block_timestamp").alias("block_date")
        )
        return _latest_per_key(txs, ["tx_id"], ["block_timestamp desc", "block_id desc"])

    first = load(lake.feed.where(F.col("inserted_timestamp") < F.lit(cut)))
    store.write("decode_transactions", first.withColumn("inserted_timestamp", F.lit(cut)), "block_date")
    batch = load(lake.feed.where(F.col("inserted_timestamp") >= F.lit(cut))).withColumn(
        "inserted_timestamp", F.lit(lake.as_of)
    )
    lo = batch.agg(F.min("block_date")).first()[0]
    if lo is not None:
        scope = F.coalesce(F.col("block_date"), F.lit("2099-12-31").cast("date")) >= F.lit(lo)
        store.merge("decode_transactions", batch, ["tx_id"], "block_date",
                    keep=("inserted_timestamp",), scope=scope)
    return store.read("decode_transactions").select("tx_id", "block_id", "block_timestamp", "status", "inserted_timestamp")


def replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Native prices loaded from rows changed before the feed's midpoint, then refreshed by
    delete-then-insert with the rows changed since."""
    lake = _lake(spark, data_dir)
    src = lake.native_prices.withColumn("block_date", F.to_date("hour"))
    lo, hi = src.agg(F.min("modified_timestamp"), F.max("modified_timestamp")).first()
    cut = lo + (hi - lo) / 2 if lo is not None else None
    store = _store(spark, "replace_by_key")
    store.write("native_prices", src.where(F.col("modified_timestamp") < F.lit(cut)), "block_date")
    target = store.read("native_prices")
    batch = _changed_since(src, target, 0)
    store.merge("native_prices", batch, ["complete_native_prices_id"], "block_date")
    return store.read("native_prices").select("complete_native_prices_id", "hour", "price", "modified_timestamp")


def _refresh_runs(spark: SparkSession, data_dir: str, job: str, n: int = 3):
    from chainlake.plans import refresh as R

    lake = _lake(spark, data_dir)
    store = _store(spark, job)
    runs = R.schedule(lake.feed, n)
    R.run_schedule(spark, store, lake.feed, lake.ez_prices, runs)
    return lake, store


def core_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every chain table over three runs as lines land; return each table's row count."""
    from chainlake.plans import refresh as R

    _, store = _refresh_runs(spark, data_dir, "core_refresh")
    return R.table_counts(spark, store, R.CHAIN_TABLES)


def refresh_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction fact table after incremental runs that pick up late blocks and fees."""
    _, store = _refresh_runs(spark, data_dir, "refresh_fact_transactions")
    return store.read("fact_transactions").select(
        "block_id", "tx_id", "tx_succeeded", "transition_count", "fee", "fee_payer"
    )


def refresh_core_metrics_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly metrics table after incremental runs, each recomputing from the earliest touched hour."""
    _, store = _refresh_runs(spark, data_dir, "refresh_core_metrics_hourly")
    return store.read("ez_core_metrics_hourly").select(
        "block_timestamp_hour", "block_count", "transaction_count", "total_fees_native", "total_fees_usd"
    )


def non_core_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh labels, asset metadata and prices twice (the second run changes nothing)."""
    from chainlake.plans import refresh as R
    from chainlake.plans import shared_refresh as SR

    lake = _lake(spark, data_dir)
    store = _store(spark, "non_core_refresh")
    for _ in range(2):
        SR.refresh_shared(lake, store)
    return R.table_counts(spark, store, SR.SHARED_TABLES)


def realtime_ingest_run(spark: SparkSession, data_dir: str, as_of=None, head: int | None = None,
                        limit: int = config.REQUEST_LIMIT, days: int = 3, store_dir: str | None = None) -> DataFrame:
    """Fold recently registered lines into the landed ledger, then plan requests for missing heights.

    ``head`` defaults to the highest height in the feed.  The ledger and the manifest are
    written to the tables below ``store_dir``, where the next run finds the ledger; the manifest
    is returned.
    """
    lake = _lake(spark, data_dir)
    now = as_of or lake.as_of
    if head is None:
        head = lake.parsed.agg(F.max("block_number")).first()[0] or 0
    store = _store(spark, "realtime_ingest_run", store_dir)
    recent = G.landed_heights(G.parse_feed(G.recent_lines(lake.feed, now, days)))
    prior = store.read("landed_heights")
    ledger = G.merge_ledger(prior, recent)
    store.write("landed_heights", ledger)
    manifest = G.backfill_manifest(G.expected_heights(spark, head), store.read("landed_heights"), limit)
    store.write("request_manifest", manifest)
    return store.read("request_manifest")


def completeness_history(spark: SparkSession, data_dir: str, n: int = 4, store_dir: str | None = None) -> DataFrame:
    """Block audits at increasing times, each re-checking only a recent window or from the
    last missing height, appended to the history below ``store_dir`` that earlier runs never change."""
    from chainlake.plans import refresh

    lake = _lake(spark, data_dir)
    store = _store(spark, "completeness_history", store_dir)
    for as_of in refresh.schedule(lake.feed, n):
        seen = Lake(spark, data_dir, feed=lake.feed.where(F.col("inserted_timestamp") <= F.lit(as_of)))
        scope = O.audit_scope(seen.fact_blocks, as_of, store.read("blocks_completeness"))
        store.append("blocks_completeness", O.blocks_completeness(seen.fact_blocks, as_of, scope=scope))
    hist = store.read("blocks_completeness")
    return hist.select(
        "test_timestamp", "min_block", "max_block", "blocks_tested", "blocks_impacted_count", "blocks_impacted_array"
    )


# Times of the transaction and call audits of a first load and two later runs.
CHILD_AUDIT_RUNS = ("2024-09-25 00:00:00", "2024-10-10 00:00:00", "2024-10-20 00:00:00")


def child_audit_history(spark: SparkSession, data_dir: str, runs: tuple[str, ...] = CHILD_AUDIT_RUNS,
                        store_dir: str | None = None) -> DataFrame:
    """Transaction and call audits at the given times, appended to the history below ``store_dir``.

    A run sees the lines registered before it.  What it tests again follows from the history's
    newest row of the same audit.
    """
    store = _store(spark, "child_audit_history", store_dir)
    staged = _store(spark, "child_audit_arrivals")
    staged.write("arrivals", B.arrivals(Lake.with_next(spark, data_dir).parsed))
    for as_of in runs:
        seen = _lake(spark, data_dir)
        seen.kept = B.kept_before(staged.read("arrivals"), as_of)
        for name, audit, inputs in (
            ("transactions", O.transactions_completeness, (seen.blocks, seen.transactions)),
            ("transitions", O.transitions_completeness, (seen.transactions, seen.transitions)),
        ):
            history = store.read("child_audits")
            earlier = None if history is None else history.where(F.col("test_name") == name)
            if earlier is not None and earlier.isEmpty():
                earlier = None
            row = audit(seen.fact_blocks, *inputs, as_of, history=earlier)
            store.append("child_audits", row.withColumnRenamed(f"{name}_impacted_count", "items_impacted_count").select(
                "test_name", "test_timestamp", "min_block", "max_block", "min_block_timestamp", "max_block_timestamp",
                "blocks_tested", "blocks_impacted_count", "blocks_impacted_array", "items_impacted_count",
            ))
    return store.read("child_audits")


def feed_quarantine(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Lines that ingest can't use, written to a quarantine table with the reason and whether the block came after all."""
    store = _store(spark, "feed_quarantine", store_dir)
    store.write("feed_lines", G.classified_lines(Lake.with_next(spark, data_dir).feed))
    store.write("quarantine", G.quarantined(store.read("feed_lines")))
    return store.read("quarantine")


# Programs, balances and payers ----------------------------------------------------

def program_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All programs that each deployed program relies on, to see what an upgrade or a fault affects."""
    shared_dir(spark)
    return R.program_dependencies(Lake.with_next(spark, data_dir).deployments)


def program_first_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake.with_next(spark, data_dir)
    return R.program_first_calls(X.dim_programs(spark, lake.deployments), lake.transitions)


def token_holder_balances_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return L.token_holder_balances_daily(lake.fact_transfers, lake.fees, lake.fact_blocks, lake.dim_tokens)


def payer_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.payer_retention_weekly(_lake(spark, data_dir).fact_transactions)


def solution_reward_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.solution_reward_share_daily(_lake(spark, data_dir).solutions)


def hash_link_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks that don't link to the block below them; no rows means the chain is whole."""
    return O.hash_link_breaks(Lake.with_next(spark, data_dir).blocks)


def block_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log of blocks that landed again with other content."""
    return B.block_revisions(Lake.with_next(spark, data_dir).parsed)


def program_upgrade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate of each program edition while in force, to see whether an upgrade broke its callers."""
    lake = Lake.with_next(spark, data_dir)
    return R.program_upgrade_impact(lake.deployments, lake.transitions)


def swap_candles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly price candles per token pair, for tokens that no price feed covers."""
    lake = _lake(spark, data_dir)
    return D.swap_candles_hourly(lake.fact_swaps, lake.transactions)


def exchange_fund_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that money leaving exchanges can have reached, over any number of transfers."""
    shared_dir(spark)
    lake = Lake.with_next(spark, data_dir)
    return C.exchange_fund_trace(lake.fact_transfers, lake.labels)


def address_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile for each address across all chain tables."""
    lake = Lake.with_next(spark, data_dir)
    return C.address_profiles(lake.fact_transactions, lake.fact_transfers, lake.solutions, lake.round_batches, lake.labels)


def rebuild_chain_tables(spark: SparkSession, data_dir: str, loaded_before: str = "2024-10-16 06:00:00",
                         as_of: str = "2024-10-20 00:00:00", store_dir: str | None = None) -> DataFrame:
    """Rebuild all stored chain tables from the whole feed and report how many rows changed in each.

    Without tables below ``store_dir``, they are first loaded from the lines registered before ``loaded_before``.
    """
    from chainlake.plans import rebuild, refresh

    store = _store(spark, "rebuild_chain_tables", store_dir)
    lake = Lake.with_next(spark, data_dir)
    if store.read(refresh.KEPT) is None:
        refresh.run_once(spark, store, Lake.with_next(spark, data_dir, before=loaded_before).feed, lake.ez_prices, as_of)
    return rebuild.rebuild_chain_tables(spark, store, lake.feed, lake.ez_prices, as_of)


def write_clustered_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transfer ledger partitioned by date and sorted by tx id, then read it back."""
    from chainlake.plans import layout as L

    store = _store(spark, "write_clustered_facts")
    path = store.path("fact_transfers")
    L.write_clustered(_lake(spark, data_dir).fact_transfers, path, "block_timestamp", ["tx_id", "transition_id"])
    back = spark.read.parquet(path)
    return back.select("block_date", "block_id", "tx_id", "transition_id", "transfer_type", "amount")


def check_suite(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every declared check on the published chain tables, with pass / warn / fail and totals."""
    from chainlake.plans import suites as S

    lake = _lake(spark, data_dir)
    store = _store(spark, "check_suite")
    lake.keep_blocks(store)
    now = as_of or lake.as_of
    return Q.check_suite(spark, *S.full_checks(lake, now), now, store.path("failures"))


def daily_recent_tests(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Freshness, null, uniqueness and gap checks on each fact table's recent days."""
    from chainlake.plans import suites as S

    lake = _lake(spark, data_dir)
    store = _store(spark, "daily_recent_tests")
    lake.keep_blocks(store)
    now = as_of or lake.as_of
    return Q.check_suite(spark, *S.recent_checks(lake, now), now, store.path("failures"))
