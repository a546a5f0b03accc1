"""Twelve-hourly refresh of labels, asset metadata and prices from the shared feeds.

Key-addressed tables read only feed rows changed since their stored cursor and replace
rows by key; single-row selections and the combined tables are recomputed from their
small inputs.  A run over unchanged input rewrites nothing.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from chainlake.operators.merge import changed_since
from chainlake.operators.store import TableStore
from chainlake.plans import prices as P

SHARED_TABLES = [
    "dim_labels", "native_asset_metadata", "native_prices", "dim_asset_metadata",
    "fact_prices_ohlc_hourly", "token_asset_metadata", "token_prices", "ez_asset_metadata",
    "ez_prices_hourly",
]


def _incremental(store: TableStore, name: str, source, keys: list[str], keep=()) -> None:
    target = store.read(name)
    batch = changed_since(source, target, 0)
    if target is not None and batch.isEmpty():
        return
    store.merge(name, batch, keys, None, keep=keep)


def _recompute(store: TableStore, name: str, df) -> None:
    target = store.read(name)
    if target is not None and target.exceptAll(df).isEmpty() and df.exceptAll(target).isEmpty():
        return
    store.write(name, df)


def refresh_shared(lake, store: TableStore) -> None:
    """One refresh of every shared-feed table, in dependency order."""
    _incremental(store, "dim_labels", lake.labels, ["dim_labels_id"])
    _incremental(store, "native_asset_metadata", lake.native_meta, ["complete_native_asset_metadata_id"])
    _incremental(store, "native_prices", lake.native_prices, ["complete_native_prices_id"])
    meta = lake.shared("provider_asset_meta")
    _incremental(
        store, "dim_asset_metadata",
        P.dim_asset_metadata(meta).join(
            meta.select(F.col("complete_provider_asset_metadata_id").alias("dim_asset_metadata_id"),
                        "modified_timestamp"),
            "dim_asset_metadata_id",
        ),
        ["dim_asset_metadata_id"],
    )
    candles = lake.shared("provider_price_feed")
    stored_meta = store.read("dim_asset_metadata")
    changed = changed_since(candles, _ohlc_cursor(store), 0)
    latest = P.prices_ohlc_hourly(changed, stored_meta).join(
        candles.select(F.col("complete_provider_prices_id").alias("fact_prices_ohlc_hourly_id"), "modified_timestamp"),
        "fact_prices_ohlc_hourly_id",
    )
    target = store.read("fact_prices_ohlc_hourly")
    if target is None or not latest.isEmpty():
        if target is not None:
            # A stored candle survives when it is newer than the incoming one for its key.
            keys = ["asset_id", "hour", "provider"]
            both = latest.unionByName(target)
            from chainlake.operators.dedup import latest_per_key

            latest = latest_per_key(both, keys, ["modified_timestamp desc", "fact_prices_ohlc_hourly_id desc"])
        store.merge("fact_prices_ohlc_hourly", latest, ["asset_id", "hour", "provider"], None)
    _recompute(store, "token_asset_metadata", lake.token_meta)
    _recompute(store, "token_prices", lake.token_prices)
    _recompute(
        store, "ez_asset_metadata",
        P.ez_asset_metadata(store.read("token_asset_metadata"), store.read("native_asset_metadata")),
    )
    _recompute(
        store, "ez_prices_hourly", P.ez_prices_hourly(store.read("token_prices"), store.read("native_prices"))
    )


def _ohlc_cursor(store: TableStore):
    stored = store.read("fact_prices_ohlc_hourly")
    return stored
