"""Address labels, asset metadata and prices of the chain asset from the shared feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake import config
from chainlake.operators.dedup import latest_per_key

LABEL_COLUMNS = [
    "blockchain", "creator", "address", "address_name", "label_type", "label_subtype",
    "project_name", "modified_timestamp", "dim_labels_id",
]


def dim_labels(labels: DataFrame, chain: str = config.CHAIN_NAME) -> DataFrame:
    """This chain's address labels, unchanged, with the source's change time."""
    return labels.where(F.col("blockchain") == chain).select(*LABEL_COLUMNS)


def native_asset_metadata(src: DataFrame, chain: str = config.CHAIN_NAME) -> DataFrame:
    """Native-asset metadata rows whose blockchain is exactly the chain name."""
    return src.where(F.col("blockchain") == chain).select(
        "complete_native_asset_metadata_id", "asset_id", "symbol", "name", "decimals",
        "blockchain", "is_deprecated", "provider", "source", "modified_timestamp",
    )


def native_prices(src: DataFrame, chain: str = config.CHAIN_NAME) -> DataFrame:
    """Hourly native prices of the chain; repeated hours and NULL prices are kept."""
    return src.where(F.col("blockchain") == chain).select(
        "complete_native_prices_id", "hour", "asset_id", "symbol", "name", "decimals", "price",
        "blockchain", "is_imputed", "is_deprecated", "provider", "modified_timestamp",
    )


def dim_asset_metadata(src: DataFrame, asset: str = config.CHAIN_ASSET_ID, chain: str = config.CHAIN_NAME) -> DataFrame:
    """Provider metadata of the asset's native listing (source address NULL), addressed by chain name.

    The filter reads the source ``token_address`` before it is replaced.
    """
    return src.where((F.col("asset_id") == asset) & F.col("token_address").isNull()).select(
        F.col("complete_provider_asset_metadata_id").alias("dim_asset_metadata_id"),
        F.lit(chain).alias("token_address"),
        "asset_id",
        "symbol",
        "name",
        F.lit(chain).alias("blockchain"),
        F.col("platform_id").alias("blockchain_id"),
        "provider",
    )


def prices_ohlc_hourly(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Provider candles of assets in ``metadata``, the latest revision per (asset, hour, provider).

    A left-semi join filters to listed assets without multiplying rows; the small listing
    side is broadcast when Spark measures it small (adaptive execution).
    """
    listed = prices.join(metadata.select("asset_id"), "asset_id", "left_semi")
    latest = latest_per_key(
        listed,
        ["asset_id", "recorded_hour", "provider"],
        ["modified_timestamp desc", "complete_provider_prices_id desc"],
    )
    return latest.select(
        "asset_id",
        F.col("recorded_hour").alias("hour"),
        "provider",
        "open",
        "high",
        "low",
        "close",
        F.col("complete_provider_prices_id").alias("fact_prices_ohlc_hourly_id"),
    )


def token_asset_metadata(src: DataFrame, asset: str = config.CHAIN_ASSET_ID) -> DataFrame:
    """The single best token-metadata row of the asset, with name, chain and address fixed.

    Best is not deprecated first, then the smallest ``blockchain_id``, then the smallest id.
    """
    best = latest_per_key(
        src.where(F.col("asset_id") == asset),
        ["asset_id"],
        ["is_deprecated", "blockchain_id", "complete_token_asset_metadata_id"],
    )
    return best.select(
        "complete_token_asset_metadata_id",
        F.lower(F.lit(config.CHAIN_ASSET_ID)).alias("token_address"),
        "asset_id",
        "symbol",
        F.lit(config.CHAIN_ASSET_NAME).alias("name"),
        "decimals",
        F.lit(config.CHAIN_NAME).alias("blockchain"),
        F.lit(config.CHAIN_NAME).alias("blockchain_name"),
        "blockchain_id",
        "is_deprecated",
        "provider",
    )


def token_prices(src: DataFrame, asset: str = config.CHAIN_ASSET_ID, per_hour: bool = False) -> DataFrame:
    """Token price selection of the asset.

    By default one row survives for the asset (the hour is not part of the key), exactly
    as the published table has it; ``per_hour=True`` keeps the best row of every hour.
    """
    rows = src.where(F.col("asset_id") == asset)
    if per_hour:
        best = latest_per_key(
            rows,
            ["asset_id", "hour"],
            ["is_deprecated", "blockchain_id", "modified_timestamp desc", "complete_token_prices_id"],
        )
    else:
        best = latest_per_key(
            rows, ["asset_id"], ["is_deprecated", "blockchain_id", "hour desc", "complete_token_prices_id"]
        )
    return best.select(
        "complete_token_prices_id",
        "hour",
        F.lower(F.lit(config.CHAIN_ASSET_ID)).alias("token_address"),
        "asset_id",
        "symbol",
        F.lit(config.CHAIN_ASSET_NAME).alias("name"),
        "decimals",
        "price",
        F.lit(config.CHAIN_NAME).alias("blockchain"),
        "blockchain_id",
        "is_imputed",
        "is_deprecated",
    )


def ez_asset_metadata(token_meta: DataFrame, native_meta: DataFrame) -> DataFrame:
    """Token and native metadata of the asset in one table; ``is_native`` is true on both."""
    cols = ["token_address", "asset_id", "symbol", "name", "decimals", "blockchain"]
    token = token_meta.select(
        F.col("complete_token_asset_metadata_id").alias("ez_asset_metadata_id"), *cols,
        F.lit(True).alias("is_native"), "is_deprecated",
    )
    native = native_meta.select(
        F.col("complete_native_asset_metadata_id").alias("ez_asset_metadata_id"),
        F.lit(None).cast("string").alias("token_address"),
        *cols[1:],
        F.lit(True).alias("is_native"),
        "is_deprecated",
    )
    return token.unionByName(native)


def ez_prices_hourly(token_px: DataFrame, native_px: DataFrame) -> DataFrame:
    """Token prices (``is_native`` false) and native prices (NULL address, true) together."""
    cols = ["hour", "token_address", "symbol", "name", "decimals", "price", "blockchain"]
    token = token_px.select(
        F.col("complete_token_prices_id").alias("ez_prices_hourly_id"), *cols,
        F.lit(False).alias("is_native"), "is_imputed", "is_deprecated",
    )
    native = native_px.select(
        F.col("complete_native_prices_id").alias("ez_prices_hourly_id"),
        "hour",
        F.lit(None).cast("string").alias("token_address"),
        *cols[2:],
        F.lit(True).alias("is_native"),
        "is_imputed",
        "is_deprecated",
    )
    return token.unionByName(native)


# Check SQL (DuckDB, tables as views under their own names) stating each table.
DIM_LABELS_SQL = """
SELECT blockchain, creator, address, address_name, label_type, label_subtype, project_name,
       modified_timestamp, dim_labels_id
FROM address_labels WHERE blockchain = 'aleo'
"""

NATIVE_ASSET_METADATA_SQL = """
SELECT complete_native_asset_metadata_id, asset_id, symbol, name, decimals, blockchain, is_deprecated,
       provider, source, modified_timestamp
FROM native_asset_meta WHERE blockchain = 'aleo'
"""

NATIVE_PRICES_SQL = """
SELECT complete_native_prices_id, hour, asset_id, symbol, name, decimals, price, blockchain, is_imputed,
       is_deprecated, provider, modified_timestamp
FROM native_price_feed WHERE blockchain = 'aleo'
"""

DIM_ASSET_METADATA_SQL = """
SELECT complete_provider_asset_metadata_id AS dim_asset_metadata_id, 'aleo' AS token_address, asset_id,
       symbol, name, 'aleo' AS blockchain, platform_id AS blockchain_id, provider
FROM provider_asset_meta WHERE asset_id = 'aleo' AND token_address IS NULL
"""

FACT_PRICES_OHLC_HOURLY_SQL = """
SELECT asset_id, recorded_hour AS hour, provider, open, high, low, close,
       complete_provider_prices_id AS fact_prices_ohlc_hourly_id
FROM provider_price_feed
WHERE asset_id IN (SELECT asset_id FROM provider_asset_meta WHERE asset_id = 'aleo' AND token_address IS NULL)
QUALIFY row_number() OVER (PARTITION BY asset_id, recorded_hour, provider
                           ORDER BY modified_timestamp DESC NULLS FIRST, complete_provider_prices_id DESC) = 1
"""

TOKEN_ASSET_METADATA_SQL = """
SELECT complete_token_asset_metadata_id, 'aleo' AS token_address, asset_id, symbol, 'Aleo' AS name, decimals,
       'aleo' AS blockchain, 'aleo' AS blockchain_name, blockchain_id, is_deprecated, provider
FROM token_asset_meta WHERE asset_id = 'aleo'
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY is_deprecated ASC NULLS LAST,
        blockchain_id ASC NULLS LAST, complete_token_asset_metadata_id ASC NULLS LAST) = 1
"""

_TOKEN_PRICE_COLUMNS = """complete_token_prices_id, hour, 'aleo' AS token_address, asset_id, symbol, 'Aleo' AS name,
       decimals, price, 'aleo' AS blockchain, blockchain_id, is_imputed, is_deprecated"""

TOKEN_PRICES_SQL = f"""
SELECT {_TOKEN_PRICE_COLUMNS}
FROM token_price_feed WHERE asset_id = 'aleo'
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY is_deprecated ASC NULLS LAST,
        blockchain_id ASC NULLS LAST, hour DESC NULLS FIRST, complete_token_prices_id ASC NULLS LAST) = 1
"""

TOKEN_PRICES_PER_HOUR_SQL = f"""
SELECT {_TOKEN_PRICE_COLUMNS}
FROM token_price_feed WHERE asset_id = 'aleo'
QUALIFY row_number() OVER (PARTITION BY asset_id, hour ORDER BY is_deprecated ASC NULLS LAST,
        blockchain_id ASC NULLS LAST, modified_timestamp DESC NULLS FIRST,
        complete_token_prices_id ASC NULLS LAST) = 1
"""

EZ_ASSET_METADATA_SQL = f"""
SELECT complete_token_asset_metadata_id AS ez_asset_metadata_id, token_address, asset_id, symbol, name,
       decimals, blockchain, TRUE AS is_native, is_deprecated
FROM ({TOKEN_ASSET_METADATA_SQL})
UNION ALL
SELECT complete_native_asset_metadata_id, NULL, asset_id, symbol, name, decimals, blockchain, TRUE, is_deprecated
FROM native_asset_meta WHERE blockchain = 'aleo'
"""

EZ_PRICES_HOURLY_SQL = f"""
SELECT complete_token_prices_id AS ez_prices_hourly_id, hour, token_address, symbol, name, decimals, price,
       blockchain, FALSE AS is_native, is_imputed, is_deprecated
FROM ({TOKEN_PRICES_SQL})
UNION ALL
SELECT complete_native_prices_id, hour, NULL, symbol, name, decimals, price, blockchain, TRUE, is_imputed,
       is_deprecated
FROM native_price_feed WHERE blockchain = 'aleo'
"""
