"""Running public balances of every address and token.

Movements are totalled per address, token and day before anything runs in order, so an address
with a tenth of all transfers costs a window of one row a day.  Base units are exact whole
numbers; a total may pass 38 digits on the way and come back, so it is kept as two numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake import config
from chainlake.functions.chain import scale_down

WHOLE = "decimal(38,0)"
# A total is high * HALF + low.
HALF = "1" + "0" * 19


def base_units(amount: Column) -> Column:
    """1,000,000 times an amount with six decimals, exactly."""
    return F.translate(amount.cast("decimal(38,6)").cast("string"), ".", "").cast(WHOLE)


def _halves(units: Column) -> tuple[Column, Column]:
    half = F.lit(HALF).cast("decimal(20,0)")
    low = units % half
    high = ((units - low) / half).cast("decimal(20,0)")
    return high, low.cast("decimal(20,0)")


def _joined(high: Column, low: Column) -> Column:
    """high * HALF + low, or null beyond 38 digits."""
    half = F.lit(HALF).cast("decimal(20,0)")
    rest = (low % half).cast(WHOLE)
    top = (high + ((low - rest) / half).cast(WHOLE)).cast(WHOLE)
    # Both parts get one sign, so that the product alone never is longer than the total.
    borrow = F.when((top > 0) & (rest < 0), 1).when((top < 0) & (rest > 0), -1).otherwise(0)
    return F.try_add(F.try_multiply((top - borrow).cast(WHOLE), half), (rest + borrow * half).cast(WHOLE)).cast(WHOLE)


def exact_total(amount: Column) -> Column:
    """Sum of amounts with six decimals, whatever it passes on the way; null if it doesn't fit 38 digits."""
    high, low = _halves(base_units(amount))
    return scale_down(_joined(F.sum(high).cast(WHOLE), F.sum(low).cast(WHOLE)), 6, 6)


def movements(transfers: DataFrame, fees: DataFrame) -> DataFrame:
    """What each transfer and fee adds to or takes from an address: address, token, date, sign, amount."""
    date = F.to_date("block_timestamp").alias("balance_date")
    moved = transfers.where("tx_succeeded").select(
        date, "token_address", F.col("amount").cast("decimal(38,6)").alias("amount"),
        F.explode(F.array(F.struct(F.col("receiver").alias("address"), F.lit(1).alias("sign")),
                          F.struct(F.col("sender").alias("address"), F.lit(-1).alias("sign")))).alias("leg"),
    ).select("leg.address", "token_address", "balance_date", "leg.sign", "amount")
    paid = fees.select(
        F.col("fee_payer").alias("address"), F.lit(config.NATIVE_TOKEN_ID).alias("token_address"), date,
        F.lit(-1).alias("sign"), F.col("fee").cast("decimal(38,6)").alias("amount"),
    )
    return moved.unionByName(paid).where(F.col("address").isNotNull())


def token_holder_balances_daily(transfers: DataFrame, fees: DataFrame, blocks: DataFrame, tokens: DataFrame) -> DataFrame:
    """Closing balance of each address and token on every day from its first movement to the last block.

    Balances start at 0 and may be negative.  From a movement without an amount on they are
    unknown.  ``tokens`` has one row per ``token_id``.
    """
    high, low = _halves(base_units(F.col("amount")))
    pair = ["address", "token_address"]
    daily = movements(transfers, fees).groupBy(*pair, "balance_date").agg(
        F.sum(F.col("sign") * high).cast(WHOLE).alias("high"),
        F.sum(F.col("sign") * low).cast(WHOLE).alias("low"),
        F.count_if(F.col("amount").isNull()).alias("unknown"),
    )
    days = Window.partitionBy(*pair).orderBy("balance_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(WHOLE)
    closing = daily.select(
        *pair, "balance_date", F.lead("balance_date").over(days).alias("next"),
        F.when(F.sum("unknown").over(so_far) == 0, _joined(total("high"), total("low"))).alias("balance_raw"),
    )
    # Names join one row per movement day: the days between would bring the native token's rows to one task many times over.
    named = tokens.select(F.col("token_id").alias("token_address"), "symbol", "decimals")
    closing = closing.join(named, "token_address", "left")
    last = blocks.agg(F.max(F.to_date("block_timestamp")).alias("last"))
    until = F.coalesce(F.date_sub("next", 1), F.greatest("last", "balance_date"))
    filled = closing.join(F.broadcast(last)).select(
        F.explode(F.sequence("balance_date", until)).alias("balance_date"), *pair, "symbol", "decimals", "balance_raw"
    )
    units = F.col("balance_raw").cast("double") / F.pow(F.lit(10.0), F.col("decimals"))
    return filled.select("balance_date", *pair, "symbol", "decimals", "balance_raw", units.alias("balance"))
