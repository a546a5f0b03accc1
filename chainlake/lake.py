"""A data folder of landed tables and the chain tables derived from it.

``Lake`` reads the landed feed and the shared feeds from one folder (one Parquet table
per name) and builds every chain table lazily, each from the tables it depends on, in
lineage order:

    feed -> parsed lines -> kept blocks -> blocks, batches, solutions
                                       -> transactions -> calls -> transfers, tokens, swaps
                                                       -> fees -> fact transactions -> hourly metrics

Frames are built once per ``Lake`` and reused, so one job's plan shares its inputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators.store import TableStore
from chainlake.plans import blocks as B
from chainlake.plans import defi as D
from chainlake.plans import ingest as G
from chainlake.plans import prices as P
from chainlake.plans import transactions as X
from chainlake.plans import transfers as T
from chainlake.session import use_utc
from chainlake.sources import read_block_feed, read_shared
from chainlake.sources.feed import spread


class Lake:
    """Tables of one data folder.  ``feed`` may be given to build from another set of lines."""

    def __init__(self, spark: SparkSession, data_dir: str, feed: DataFrame | None = None):
        self.spark = use_utc(spark)
        self.data_dir = data_dir.rstrip("/")
        self._feed = feed

    @classmethod
    def with_next(cls, spark: SparkSession, data_dir: str, before=None) -> Lake:
        """The lake over ``block_feed`` and ``block_feed_next`` read as one feed; ``before`` cuts by registration time."""
        first, following = (read_block_feed(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
                            for name in ("block_feed", "block_feed_next"))
        feed = first.unionByName(following)
        if before is not None:
            feed = feed.where(F.col("inserted_timestamp") < F.lit(before).cast("timestamp"))
        return cls(spark, data_dir, feed)

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def shared(self, name: str) -> DataFrame:
        return read_shared(self.spark, self.path(name), name)

    # Landed lines ---------------------------------------------------------------
    @cached_property
    def feed(self) -> DataFrame:
        return self._feed if self._feed is not None else read_block_feed(self.spark, self.path("block_feed"))

    @cached_property
    def as_of(self):
        """Default "now": the registration time of the newest landed line."""
        return self.feed.agg(F.max("inserted_timestamp").alias("t")).first()["t"]

    @cached_property
    def parsed(self) -> DataFrame:
        return G.parse_feed(spread(self.feed, self.spark))

    # Blocks -----------------------------------------------------------------------
    @cached_property
    def kept(self) -> DataFrame:
        return B.kept_blocks(self.parsed)

    def keep_blocks(self, store: TableStore) -> None:
        """Write the kept blocks to the store; tables built afterwards read them there.

        For jobs over many tables: each would parse the feed and choose the newest arrivals again.
        """
        store.write("kept_blocks", self.kept)
        self.kept = store.read("kept_blocks")

    @cached_property
    def blocks(self) -> DataFrame:
        return B.decode_blocks(self.kept)

    @cached_property
    def fact_blocks(self) -> DataFrame:
        return B.fact_blocks(self.blocks)

    @cached_property
    def round_batches(self) -> DataFrame:
        return B.round_batches(self.kept)

    @cached_property
    def solutions(self) -> DataFrame:
        return B.block_solutions(self.kept)

    @cached_property
    def tips(self) -> DataFrame:
        return B.max_block_by_date(self.blocks)

    # Transactions ---------------------------------------------------------------
    @cached_property
    def txf(self) -> DataFrame:
        return X.transactions_frame(self.kept)

    @cached_property
    def transactions(self) -> DataFrame:
        return X.decode_transactions(self.txf)

    @cached_property
    def trf(self) -> DataFrame:
        return X.transitions_frame(self.txf)

    @cached_property
    def transitions(self) -> DataFrame:
        return X.fact_transitions(self.trf)

    @cached_property
    def fees(self) -> DataFrame:
        return X.transaction_fees(self.txf)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return X.fact_transactions(self.transactions, self.fees)

    @cached_property
    def deployments(self) -> DataFrame:
        return X.program_deployments(self.txf)

    # Transfers and tokens -----------------------------------------------------
    @cached_property
    def native_transfers(self) -> DataFrame:
        return T.native_transfers(self.trf)

    @cached_property
    def token_transfers(self) -> DataFrame:
        return T.token_transfers(self.trf)

    @cached_property
    def fact_transfers(self) -> DataFrame:
        return T.all_transfers(self.trf)

    @cached_property
    def tokens(self) -> DataFrame:
        return T.token_registrations(self.spark, self.trf)

    @cached_property
    def dim_tokens(self) -> DataFrame:
        return T.dim_token_registrations(self.tokens)

    # Exchange ----------------------------------------------------------------------
    @cached_property
    def swaps(self) -> DataFrame:
        return D.swaps_frame(self.trf, self.tokens)

    @cached_property
    def fact_swaps(self) -> DataFrame:
        return D.fact_swaps(self.swaps)

    @cached_property
    def liquidity(self) -> DataFrame:
        return D.liquidity_actions(self.trf, self.tokens)

    # Labels and prices ---------------------------------------------------------
    @cached_property
    def labels(self) -> DataFrame:
        return P.dim_labels(self.shared("address_labels"))

    @cached_property
    def native_meta(self) -> DataFrame:
        return P.native_asset_metadata(self.shared("native_asset_meta"))

    @cached_property
    def native_prices(self) -> DataFrame:
        return P.native_prices(self.shared("native_price_feed"))

    @cached_property
    def asset_meta(self) -> DataFrame:
        return P.dim_asset_metadata(self.shared("provider_asset_meta"))

    @cached_property
    def token_meta(self) -> DataFrame:
        return P.token_asset_metadata(self.shared("token_asset_meta"))

    @cached_property
    def token_prices(self) -> DataFrame:
        return P.token_prices(self.shared("token_price_feed"))

    @cached_property
    def ez_prices(self) -> DataFrame:
        return P.ez_prices_hourly(self.token_prices, self.native_prices)
