"""Check SQL (DuckDB dialect) stating what some queries return, keyed by query name.

Each statement runs over the landed tables registered as views under their own names.
The statements live beside the code of the tables they describe.
"""

from chainlake.operators.sequence import GAP_RANGES_SQL
from chainlake.plans import blocks, defi, ingest, prices, transactions, transfers
from chainlake.plans.analytics import BLOCK_INTERVAL_DAILY_SQL, DEPLOYMENTS_DAILY_SQL, MORE_SQL, REPORT_SQL

ORACLE_SQL: dict[str, str] = {
    "dim_labels": prices.DIM_LABELS_SQL,
    "native_asset_metadata": prices.NATIVE_ASSET_METADATA_SQL,
    "native_prices": prices.NATIVE_PRICES_SQL,
    "dim_asset_metadata": prices.DIM_ASSET_METADATA_SQL,
    "fact_prices_ohlc_hourly": prices.FACT_PRICES_OHLC_HOURLY_SQL,
    "token_asset_metadata": prices.TOKEN_ASSET_METADATA_SQL,
    "token_prices": prices.TOKEN_PRICES_SQL,
    "token_prices_per_hour": prices.TOKEN_PRICES_PER_HOUR_SQL,
    "ez_asset_metadata": prices.EZ_ASSET_METADATA_SQL,
    "ez_prices_hourly": prices.EZ_PRICES_HOURLY_SQL,
    "decode_blocks": blocks.DECODE_BLOCKS_SQL,
    "fact_blocks": blocks.FACT_BLOCKS_SQL,
    "max_block_by_date": blocks.MAX_BLOCK_BY_DATE_SQL,
    "fact_block_solutions": blocks.FACT_BLOCK_SOLUTIONS_SQL,
    "fact_block_round_batches": blocks.FACT_BLOCK_ROUND_BATCHES_SQL,
    "landed_heights": ingest.LANDED_HEIGHTS_SQL,
    "block_interval_daily": BLOCK_INTERVAL_DAILY_SQL,
    "gap_ranges": GAP_RANGES_SQL,
    "transaction_fees": transactions.TRANSACTION_FEES_SQL,
    "native_transfers": transfers.NATIVE_TRANSFERS_SQL,
    "token_transfers": transfers.TOKEN_TRANSFERS_SQL,
    "token_registrations": transfers.TOKEN_REGISTRATIONS_SQL,
    "arcane_swaps": defi.ARCANE_SWAPS_SQL,
    "fact_swaps": defi.FACT_SWAPS_SQL,
    "liquidity_actions": defi.LIQUIDITY_ACTIONS_SQL,
    **{name: sql for name, sql in REPORT_SQL.items() if not name.endswith("_counts")},
    **MORE_SQL,
    "deployments_daily": DEPLOYMENTS_DAILY_SQL,
}
