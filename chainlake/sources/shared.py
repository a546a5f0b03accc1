"""Shared cross-chain feeds: address labels and six asset-metadata and price feeds.

Each is read with a declared schema, never inferred, so a changed upstream column
fails loudly instead of silently retyping a published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D, B, TS, DT = (
    T.StringType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
    T.DateType(),
)

_AUDIT = [("provider", S), ("source", S), ("_inserted_timestamp", TS), ("inserted_timestamp", TS),
          ("modified_timestamp", TS), ("_invocation_id", S)]


def _schema(cols) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


SHARED_SCHEMAS: dict[str, T.StructType] = {
    "address_labels": _schema(
        [("dim_labels_id", S), ("blockchain", S), ("creator", S), ("address", S),
         ("address_name", S), ("label_type", S), ("label_subtype", S), ("project_name", S),
         ("system_created_at", TS), ("insert_date", DT), ("modified_timestamp", TS)]
    ),
    "native_asset_meta": _schema(
        [("complete_native_asset_metadata_id", S), ("asset_id", S), ("symbol", S), ("name", S),
         ("decimals", I), ("blockchain", S), ("is_deprecated", B)] + _AUDIT
    ),
    "native_price_feed": _schema(
        [("complete_native_prices_id", S), ("hour", TS), ("asset_id", S), ("symbol", S),
         ("name", S), ("decimals", I), ("price", D), ("blockchain", S), ("is_imputed", B),
         ("is_deprecated", B)] + _AUDIT
    ),
    "provider_asset_meta": _schema(
        [("complete_provider_asset_metadata_id", S), ("asset_id", S), ("token_address", S),
         ("name", S), ("symbol", S), ("platform", S), ("platform_id", S)] + _AUDIT
    ),
    "provider_price_feed": _schema(
        [("complete_provider_prices_id", S), ("asset_id", S), ("recorded_hour", TS), ("open", D),
         ("high", D), ("low", D), ("close", D)] + _AUDIT
    ),
    "token_asset_meta": _schema(
        [("complete_token_asset_metadata_id", S), ("token_address", S), ("asset_id", S),
         ("symbol", S), ("name", S), ("decimals", I), ("blockchain", S), ("blockchain_name", S),
         ("blockchain_id", S), ("is_deprecated", B)] + _AUDIT
    ),
    "token_price_feed": _schema(
        [("complete_token_prices_id", S), ("hour", TS), ("token_address", S), ("asset_id", S),
         ("symbol", S), ("name", S), ("decimals", I), ("price", D), ("blockchain", S),
         ("blockchain_name", S), ("blockchain_id", S), ("is_imputed", B), ("is_deprecated", B)]
        + _AUDIT
    ),
}


def read_shared(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one shared feed (Parquet at ``path``) with its declared schema."""
    return spark.read.schema(SHARED_SCHEMAS[name]).parquet(path)
